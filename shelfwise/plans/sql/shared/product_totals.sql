-- Each rated product's number of ratings and mean finite score.
SELECT product_id, count(*) AS rating_count, avg(finite_score) AS avg_score
FROM checked_ratings
WHERE product_id IS NOT NULL
GROUP BY ALL
