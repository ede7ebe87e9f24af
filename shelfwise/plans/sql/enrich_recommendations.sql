WITH cards AS (
    SELECT product_id, product_name, image_url
    FROM products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST, image_url NULLS LAST) = 1
)
SELECT user_id, pos, product_id, score, product_name, image_url, coalesce(rating_count, 0) AS rating_count, avg_score
FROM saved_entries LEFT JOIN cards USING (product_id) LEFT JOIN product_totals USING (product_id)
WHERE pos > 0
