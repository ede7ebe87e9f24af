-- The real-time list at each trigger; an empty list has one row with pos 0.
WITH scored AS (
    SELECT run, seq, user_id, candidate_id AS product_id,
        avg(sim * recent_score) + log10(greatest(1, count_if(liked))) - log10(greatest(1, count_if(NOT liked))) AS score
    FROM trigger_evidence
    GROUP BY ALL
)
SELECT run, seq, user_id,
    row_number() OVER (PARTITION BY run, seq, user_id ORDER BY round(score, 9) DESC, product_id)::INT AS pos, product_id, score
FROM scored
UNION ALL
SELECT run, seq, user_id, 0, NULL, NULL FROM triggers ANTI JOIN scored USING (run, seq, user_id)
