SELECT source_pos AS msg_offset, user_id, product_id, score, rated_at
FROM parsed_ratings
WHERE source_table = 'rating_messages'
