-- The 20 most similar unrated neighbours of each trigger's product.
SELECT t.run, t.seq, t.user_id, s.other_id AS candidate_id, s.sim,
    row_number() OVER (PARTITION BY t.run, t.seq, t.user_id ORDER BY s.sim DESC, s.other_id)::INT AS place
FROM triggers t
JOIN sims s USING (product_id)
ANTI JOIN ratings r ON r.user_id = t.user_id AND r.product_id = s.other_id
ANTI JOIN usable_events e ON t.run = 'feedback' AND e.user_id = t.user_id AND e.product_id = s.other_id
QUALIFY place <= 20
