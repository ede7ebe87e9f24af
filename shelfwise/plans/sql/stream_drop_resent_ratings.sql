SELECT min(event_seq) AS event_seq, user_id, product_id, score, rated_at FROM usable_events GROUP BY ALL
