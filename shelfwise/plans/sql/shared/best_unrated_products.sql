-- Each user's 20 highest positive predictions among the products that they haven't rated.
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id)::INT AS pos, product_id, score
FROM predictions ANTI JOIN ratings USING (user_id, product_id)
WHERE score > 0
QUALIFY pos <= 20
