-- The well-formed ratings of the rating file, the messages and the logs.
SELECT source_table, source_pos, integers[1] AS user_id, integers[2] AS product_id, numbers[3] AS score, integers[4] AS rated_at
FROM text_records
WHERE source_table IN ('rating_lines', 'rating_messages', 'app_logs')
    AND user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL AND rated_at IS NOT NULL
