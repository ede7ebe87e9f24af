WITH numbered AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, product_id, score) AS pos,
        product_id, score, rated_at, count(*) OVER (PARTITION BY user_id) AS n
    FROM usable_ratings
    WHERE valid_time IS NOT NULL
)
SELECT * EXCLUDE (n), if(pos > n - n // 5, 'test', 'train') AS side FROM numbered
