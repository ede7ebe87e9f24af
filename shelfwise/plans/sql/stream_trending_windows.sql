WITH counts AS (
    SELECT (rated_at // 21600 - back) * 21600 AS window_start, product_id, count(*) AS rating_count
    FROM rating_events, range(4) AS slides (back)
    WHERE rated_at BETWEEN 0 AND 9999999999
    GROUP BY ALL
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY rating_count DESC, product_id)::INT AS pos,
    product_id, rating_count
FROM counts
QUALIFY pos <= 20
