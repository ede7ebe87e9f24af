SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY event_seq DESC)::INT - 1 AS pos, event_seq, product_id, score
FROM usable_events
QUALIFY pos < 21
