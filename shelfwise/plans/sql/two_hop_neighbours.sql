WITH links AS (SELECT product_id, other_id, sim, count(*) OVER (PARTITION BY product_id) AS n FROM sims WHERE sim > 0.6),
reached AS (
    SELECT one.product_id, two.other_id, one.n, max(one.sim * two.sim) AS score
    FROM links one JOIN links two ON two.product_id = one.other_id
    WHERE two.other_id <> one.product_id
    GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY round(score, 9) DESC, other_id)::INT AS pos, other_id, score
FROM reached ANTI JOIN links USING (product_id, other_id)
QUALIFY pos <= 20 - n
