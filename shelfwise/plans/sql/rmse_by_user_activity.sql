WITH activity AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY ALL),
bands AS (SELECT user_id, max(1 << bit) AS band FROM activity, range(62) AS bits (bit) WHERE 1 << bit <= n GROUP BY ALL)
SELECT coalesce(band, 0) AS activity_band, count(DISTINCT user_id) AS user_count, count(*) AS event_count,
    sqrt(avg((score - prediction) ^ 2)) AS rmse, avg(abs(score - prediction)) AS mae
FROM predicted_events LEFT JOIN bands USING (user_id)
WHERE prediction IS NOT NULL
GROUP BY ALL
