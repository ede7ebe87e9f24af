WITH users AS (
    SELECT user_id FROM ratings WHERE user_id IS NOT NULL
    UNION SELECT user_id FROM rating_events
    UNION SELECT user_id FROM stream_recs
    UNION SELECT user_id FROM user_factors
), offers AS (
    SELECT user_id, 1 AS choice, 'realtime' AS list_source, product_id, score FROM saved_entries WHERE pos > 0
    UNION ALL SELECT user_id, 2, 'offline', product_id, score FROM best_products
    UNION ALL SELECT user_id, 3, 'popular', product_id, rating_count FROM product_totals, users
), chosen AS (SELECT * FROM offers QUALIFY choice = min(choice) OVER (PARTITION BY user_id))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id)::INT AS pos,
    list_source, product_id, score
FROM chosen
QUALIFY pos <= 20
