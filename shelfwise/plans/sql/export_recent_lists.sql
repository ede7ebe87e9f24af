SELECT 'userId:' || user_id AS list_key,
    row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, product_id, score DESC)::INT - 1 AS pos,
    product_id, score, product_id || ':' || score AS entry_text
FROM usable_ratings
WHERE valid_time IS NOT NULL
QUALIFY pos < 21
