WITH scores AS (SELECT product_id, score AS given FROM ratings WHERE product_id IS NOT NULL AND isfinite(score)),
damped AS (
    SELECT product_id, count(*) AS rating_count, avg(given) AS avg_score,
        (sum(given) + 10 * (SELECT avg(given) FROM scores)) / (count(*) + 10) AS score
    FROM scores
    GROUP BY product_id
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, product_id)::INT AS pos, *
FROM (SELECT product_id, min(product_name) AS product_name FROM products GROUP BY ALL) JOIN damped USING (product_id)
QUALIFY pos <= 100
