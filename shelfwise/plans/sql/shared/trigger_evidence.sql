-- Each candidate with the history entries that its own list holds with a similarity above 0.6.
SELECT run, seq, user_id, candidate_id, recent_seq, h.product_id AS recent_product_id, h.score AS recent_score, s.sim,
    h.score > 3 AS liked
FROM trigger_candidates c
JOIN trigger_histories h USING (run, seq, user_id)
JOIN sims s ON s.product_id = c.candidate_id AND s.other_id = h.product_id
WHERE s.sim > 0.6
