SELECT user_id, product_id, count(*) AS scored_rows, avg(score) AS mean_score, prediction,
    avg((score - prediction) ^ 2) AS mean_squared_error
FROM predicted_events
WHERE prediction IS NOT NULL
GROUP BY ALL
