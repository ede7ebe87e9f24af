SELECT label AS category, row_number() OVER (PARTITION BY label ORDER BY rating_count DESC, product_id)::INT AS pos,
    product_id, rating_count, avg_score
FROM product_labels JOIN product_totals USING (product_id)
WHERE kind = 'category'
QUALIFY pos <= 20
