SELECT there.*, coalesce(back.sim, 0) AS reverse_sim
FROM sims there LEFT JOIN sims back ON back.product_id = there.other_id AND back.other_id = there.product_id
