WITH served AS (
    SELECT event_date, score, len(recs) > 0 AS is_served, list_contains([entry.product_id FOR entry IN recs], product_id) AS is_hit
    FROM usable_events e LEFT JOIN stream_recs s ON s.user_id = e.user_id AND s.saved_at < e.received_at
    QUALIFY row_number() OVER (PARTITION BY event_seq ORDER BY saved_at DESC, save_id DESC) = 1
)
SELECT event_date, count(*) AS event_count, count(*) FILTER (is_served) AS served_count, count(*) FILTER (is_hit) AS hit_count,
    count(*) FILTER (is_hit AND score > 3) AS liked_hit_count, hit_count / nullif(served_count, 0) AS hit_rate
FROM served
GROUP BY event_date
