SELECT product_id,
    (SELECT count(*) FROM ratings r WHERE r.product_id = p.product_id) AS rating_count,
    (SELECT count(*) FROM best_products b WHERE b.product_id = p.product_id) AS offline_lists,
    (SELECT count(*) FROM saved_entries e WHERE e.product_id = p.product_id) AS realtime_lists,
    (SELECT count(*) FROM sims s WHERE s.other_id = p.product_id) AS neighbour_lists
FROM (SELECT DISTINCT product_id FROM products) p
