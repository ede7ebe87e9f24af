SELECT seq AS event_seq, candidate_id, recent_seq, user_id, recent_product_id, recent_score, sim, liked
FROM trigger_evidence
WHERE run = 'events'
