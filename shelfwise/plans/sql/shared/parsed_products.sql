-- The well-formed lines of the catalogue file.
SELECT source_pos AS line_no, integers[1] AS product_id, fields[2] AS product_name, fields[5] AS image_url,
    fields[6] AS categories, fields[7] AS tags
FROM text_records
WHERE source_table = 'product_lines' AND len(fields) >= 7 AND product_id IS NOT NULL
