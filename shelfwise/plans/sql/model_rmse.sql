WITH sources AS (
    SELECT 'ratings' AS source_table, user_id, product_id, score FROM ratings
    UNION ALL SELECT 'rating_events', user_id, product_id, score FROM rating_events
), errors AS (
    SELECT source_table, true AS is_row, if(isfinite(score), score - list_dot_product(u.features, p.features), NULL) AS error,
        if(error IS NULL, NULL, count(error) OVER (PARTITION BY source_table, user_id, product_id)) AS weight
    FROM sources LEFT JOIN user_factors u USING (user_id) LEFT JOIN product_factors p USING (product_id)
)
SELECT source_table, count(error) AS scored_rows, count(is_row) - count(error) AS skipped_rows,
    sqrt(avg(error * error)) AS rmse, sqrt(sum(weight * error * error) / sum(weight)) AS weighted_rmse,
    coalesce(sum(weight), 0)::BIGINT AS total_weight
FROM (VALUES ('ratings'), ('rating_events')) AS named (source_table) LEFT JOIN errors USING (source_table)
GROUP BY ALL
