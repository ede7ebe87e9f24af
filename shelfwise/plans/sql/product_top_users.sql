SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY round(score, 9) DESC, user_id)::INT AS pos, user_id, score
FROM predictions ANTI JOIN ratings USING (user_id, product_id)
WHERE score > 0
QUALIFY pos <= 20
