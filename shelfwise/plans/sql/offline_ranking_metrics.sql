WITH relevant AS (
    SELECT DISTINCT user_id, product_id
    FROM usable_events ANTI JOIN ratings USING (user_id, product_id) SEMI JOIN user_factors USING (user_id)
    WHERE score > 3
), users AS (
    SELECT user_id, count(*) AS relevant_count, count(pos) AS hit_count, coalesce(sum(1 / log2(pos + 1)), 0) AS gain
    FROM relevant LEFT JOIN best_unrated_products USING (user_id, product_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (gain), hit_count / 20 AS precision_at_20, hit_count / relevant_count AS recall_at_20,
    gain / list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(20, relevant_count))]) AS ndcg_at_20
FROM users
