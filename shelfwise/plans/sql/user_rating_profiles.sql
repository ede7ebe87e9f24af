WITH profiles AS (
    SELECT user_id, count(*) AS rating_count, count(DISTINCT product_id) AS product_count,
        count(*) FILTER (score > 3) AS like_count, avg(score) AS avg_score,
        min(valid_time) AS first_rated_at, max(valid_time) AS last_rated_at
    FROM usable_ratings
    GROUP BY ALL
), favourites AS (
    SELECT user_id, label AS favourite_category
    FROM usable_ratings JOIN product_labels USING (product_id)
    WHERE kind = 'category' AND score > 3
    GROUP BY user_id, label
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, label) = 1
)
SELECT * FROM profiles LEFT JOIN favourites USING (user_id)
