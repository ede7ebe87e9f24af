SELECT source_table, source_pos, raw_text,
    CASE
        WHEN checked_text IS NULL OR fields = [''] THEN 'empty'
        WHEN len(fields) < if(source_table = 'product_lines', 7, 4) THEN 'too_few_fields'
        WHEN source_table = 'product_lines' THEN if(integers[1] IS NULL, 'bad_product_id', NULL)
        WHEN integers[1] IS NULL THEN 'bad_user_id'
        WHEN integers[2] IS NULL THEN 'bad_product_id'
        WHEN numbers[3] IS NULL THEN 'bad_score'
        WHEN integers[4] IS NULL THEN 'bad_time'
    END AS reason
FROM text_records
WHERE source_table <> 'recent_lists' AND reason IS NOT NULL
