WITH all_rows AS (
    SELECT product_id, score, rated_at, false AS is_added FROM ratings WHERE product_id IS NOT NULL
    UNION ALL SELECT product_id, score, rated_at, true FROM parsed_ratings WHERE source_table = 'rating_lines'
), periods AS (
    SELECT *, 0 AS yearmonth FROM all_rows
    UNION ALL
    SELECT *, strftime(make_timestamp(rated_at * 1000000), '%Y%m')::INT FROM all_rows WHERE rated_at BETWEEN 0 AND 9999999999
)
SELECT product_id, yearmonth, count(*) AS rating_count, count(*) FILTER (is_added) AS added_count,
    avg(score) FILTER (isfinite(score)) AS avg_score
FROM periods
GROUP BY ALL
