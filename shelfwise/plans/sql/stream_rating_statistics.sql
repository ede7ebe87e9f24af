WITH periods AS (
    SELECT *, 0 AS yearmonth FROM rating_events
    UNION ALL
    SELECT *, strftime(make_timestamp(rated_at * 1000000), '%Y%m')::INT FROM rating_events WHERE rated_at BETWEEN 0 AND 9999999999
)
SELECT product_id, yearmonth, count(*) AS rating_count, avg(score) FILTER (isfinite(score)) AS avg_score
FROM periods
GROUP BY ALL
