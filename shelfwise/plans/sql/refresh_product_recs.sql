SELECT product_id, count(sim + score) AS kept_count, count(*) - count(sim) AS added_count, count(*) - count(score) AS dropped_count,
    if(max(abs(score - sim)) < 1e-9, 0, max(abs(score - sim))) AS max_shift
FROM sims FULL JOIN (SELECT * FROM cosines WHERE score > 0.6) USING (product_id, other_id)
GROUP BY ALL
