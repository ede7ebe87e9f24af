SELECT seq AS event_seq, pos, user_id, product_id, score FROM trigger_lists WHERE run = 'events'
