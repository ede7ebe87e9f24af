-- The ratings that each run of the real-time recommender takes in, numbered per user by arrival.
-- The runs 'messages' and 'lists' start from the list store; only the run 'feedback' stores its ratings.
WITH feeds (run, seq, user_id, product_id, score, is_event) AS (
    SELECT unnest(['events', 'feedback']), event_seq, user_id, product_id, score, true FROM usable_events
    UNION ALL SELECT 'logs', source_pos, user_id, product_id, score, true FROM parsed_ratings WHERE source_table = 'app_logs'
    UNION ALL SELECT 'messages', source_pos, user_id, product_id, score, true FROM parsed_ratings WHERE source_table = 'rating_messages'
    UNION ALL SELECT 'messages', -pos, user_id, product_id, score, false FROM list_store_entries
    UNION ALL SELECT 'lists', -pos, user_id, product_id, score, true FROM list_store_entries
)
SELECT *,
    row_number() OVER (PARTITION BY run, user_id ORDER BY is_event, seq) AS step,
    step = count(*) OVER (PARTITION BY run, user_id) AS is_last
FROM feeds
