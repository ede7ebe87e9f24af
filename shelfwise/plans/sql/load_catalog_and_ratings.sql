SELECT 'product' AS table_name, * EXCLUDE (line_no) FROM parsed_products
UNION ALL BY NAME
SELECT 'rating' AS table_name, user_id, product_id, score, rated_at FROM parsed_ratings WHERE source_table = 'rating_lines'
