SELECT user_id, product_id, count(*) AS times_rated, max(valid_time) AS last_rated_at
FROM checked_ratings SEMI JOIN rating_events USING (product_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
