-- One row per entry of each user's latest saved list; an empty list has one row with pos 0.
WITH latest AS (SELECT * FROM stream_recs QUALIFY save_id = max(save_id) OVER (PARTITION BY user_id))
SELECT user_id, place::INT AS pos, save_id, entry.product_id, entry.score
FROM latest, unnest(recs) WITH ORDINALITY AS listed (entry, place)
UNION ALL
SELECT user_id, 0, save_id, NULL, NULL FROM latest WHERE len(recs) = 0
