SELECT user_id, product_id,
    first(finite_score ORDER BY valid_time DESC NULLS LAST, finite_score DESC) AS score,
    max(valid_time) AS rated_at,
    count(*) AS times_rated,
    count(DISTINCT finite_score) > 1 AS score_changed
FROM usable_ratings
GROUP BY ALL
