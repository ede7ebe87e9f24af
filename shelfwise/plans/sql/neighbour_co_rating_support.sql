WITH raters AS (SELECT product_id, user_id, max(score) > 3 AS likes FROM usable_ratings GROUP BY ALL),
audiences AS (
    SELECT product_id, list(user_id) AS raters, coalesce(list(user_id) FILTER (likes), []) AS likers FROM raters GROUP BY ALL
)
SELECT s.product_id, s.other_id, s.sim,
    coalesce(len(list_intersect(a.raters, b.raters)), 0) AS common_raters,
    coalesce(len(list_intersect(a.likers, b.likers)), 0) AS common_likers,
    common_raters / sqrt(len(a.raters) * len(b.raters)) AS rater_cosine
FROM sims s
LEFT JOIN audiences a ON a.product_id = s.product_id
LEFT JOIN audiences b ON b.product_id = s.other_id
