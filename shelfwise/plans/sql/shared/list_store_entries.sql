-- The well-formed among the first 21 entries of each user's list in the list store.
SELECT source_pos AS user_id, entry_pos::INT AS pos, integers[1] AS product_id, numbers[2] AS score
FROM text_records
WHERE source_table = 'recent_lists' AND product_id IS NOT NULL AND score IS NOT NULL
