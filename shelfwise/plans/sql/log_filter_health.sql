WITH rated AS (
    SELECT source_pos AS log_offset, rated_at,
        source_pos > min(source_pos) OVER (PARTITION BY user_id, product_id, score, rated_at) AS is_resent
    FROM parsed_ratings
    WHERE source_table = 'app_logs'
)
SELECT (floor(epoch_us(received_at) / 3600e6) * 3600)::BIGINT AS hour_start,
    count(*) AS line_count,
    count(payload) AS marked_count,
    count(payload) - count(rated_at) AS malformed_count,
    count(*) FILTER (rated_at < floor(epoch_us(received_at) / 1e6) - 3600) AS late_count,
    count(*) FILTER (is_resent) AS resent_count
FROM log_payloads LEFT JOIN rated USING (log_offset)
GROUP BY ALL
