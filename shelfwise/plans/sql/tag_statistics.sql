SELECT label AS tag, count(DISTINCT l.product_id) AS product_count, count(r.product_id) AS rating_count,
    count(DISTINCT user_id) AS rater_count, avg(finite_score) AS avg_score
FROM product_labels l LEFT JOIN checked_ratings r ON r.product_id = l.product_id
WHERE kind = 'tag'
GROUP BY ALL
