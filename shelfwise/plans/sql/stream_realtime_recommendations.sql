WITH fresh AS (SELECT user_id, pos, product_id, score FROM trigger_lists WHERE run = 'messages')
SELECT * FROM fresh
UNION ALL
SELECT user_id, if(pos = 0, 0, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id))::INT,
    product_id, score
FROM saved_entries ANTI JOIN fresh USING (user_id)
