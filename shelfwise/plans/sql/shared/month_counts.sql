-- The number of ratings per UTC month and product.
SELECT yearmonth, product_id, count(*) AS rating_count
FROM checked_ratings
WHERE product_id IS NOT NULL AND yearmonth IS NOT NULL
GROUP BY ALL
