-- The last 21 arrivals up to each trigger.
SELECT t.run, t.seq, t.user_id, (t.step - a.step)::INT AS pos, a.seq AS recent_seq, a.product_id, a.score
FROM triggers t
JOIN arrivals a ON a.run = t.run AND a.user_id = t.user_id AND t.step - a.step BETWEEN 0 AND 20
