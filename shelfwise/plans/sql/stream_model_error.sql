SELECT event_date, count(*) AS event_count, count(prediction) AS scored_count, sqrt(avg((score - prediction) ^ 2)) AS rmse,
    avg(score) FILTER (prediction IS NOT NULL) AS mean_score, avg(prediction) AS mean_prediction
FROM predicted_events
GROUP BY ALL
