WITH offered AS (
    SELECT user_id, product_id, score, rated_at, NULL AS msg_offset FROM usable_ratings
    UNION ALL SELECT user_id, product_id, score, rated_at, source_pos FROM parsed_ratings WHERE source_table = 'rating_messages'
)
SELECT *
FROM offered
WHERE rated_at BETWEEN 0 AND 9999999999
QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY rated_at DESC, msg_offset DESC NULLS LAST, score DESC) = 1
