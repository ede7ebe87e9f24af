SELECT seq AS event_seq, pos, user_id, recent_seq, product_id, score FROM trigger_histories WHERE run = 'events'
