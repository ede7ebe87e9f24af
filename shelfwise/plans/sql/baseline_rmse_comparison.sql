WITH overall AS (SELECT avg(score) AS mean FROM usable_ratings),
by_product AS (SELECT product_id, avg(score) AS guess FROM usable_ratings GROUP BY ALL),
by_user AS (SELECT user_id, avg(score) AS guess FROM usable_ratings GROUP BY ALL),
guesses AS (
    SELECT 'global_mean' AS predictor, score, mean AS guess FROM usable_events, overall
    UNION ALL SELECT 'product_mean', score, guess FROM usable_events LEFT JOIN by_product USING (product_id)
    UNION ALL SELECT 'user_mean', score, guess FROM usable_events LEFT JOIN by_user USING (user_id)
    UNION ALL SELECT 'factor_model', score, prediction FROM predicted_events
)
SELECT predictor, count(score) AS test_rows, count(score) FILTER (guess IS NULL AND predictor <> 'global_mean') AS fallback_rows,
    sqrt(avg((score - coalesce(guess, mean)) ^ 2)) AS rmse, avg(abs(score - coalesce(guess, mean))) AS mae
FROM unnest(['global_mean', 'product_mean', 'user_mean', 'factor_model']) AS predictors (predictor)
LEFT JOIN guesses USING (predictor), overall
GROUP BY ALL
