SELECT seq AS event_seq, place AS pos, user_id, candidate_id, sim FROM trigger_candidates WHERE run = 'events'
