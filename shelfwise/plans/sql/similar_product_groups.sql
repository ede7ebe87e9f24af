WITH RECURSIVE links AS (
    SELECT product_id, other_id FROM sims WHERE sim > 0.6 UNION SELECT other_id, product_id FROM sims WHERE sim > 0.6
), listed AS (
    SELECT product_id FROM product_recs UNION SELECT other_id FROM sims
), reached (product_id, origin_id) AS (
    SELECT product_id, product_id FROM listed
    UNION
    SELECT other_id, origin_id FROM reached JOIN links USING (product_id) WHERE origin_id < other_id
)
SELECT product_id, min(origin_id) AS group_id, count(*) OVER (PARTITION BY min(origin_id)) AS group_size
FROM reached
GROUP BY product_id
