WITH kept AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY e.pos)::INT AS pos, save_id, product_id, score
    FROM saved_entries e SEMI JOIN products USING (product_id) ANTI JOIN ratings USING (user_id, product_id)
)
SELECT * FROM kept
UNION ALL
SELECT DISTINCT user_id, 0, save_id, NULL, NULL FROM saved_entries ANTI JOIN kept USING (user_id)
