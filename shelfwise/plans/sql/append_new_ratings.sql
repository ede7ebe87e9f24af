SELECT min(source_pos) AS line_no, user_id, product_id, score, rated_at
FROM parsed_ratings ANTI JOIN ratings USING (user_id, product_id, score, rated_at)
WHERE source_table = 'rating_lines'
GROUP BY ALL
