WITH overall AS (SELECT avg(score) AS mean FROM usable_ratings),
centred AS (SELECT user_id, product_id, score - mean AS residual FROM usable_ratings, overall),
user_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM centred),
product_1 AS (
    SELECT product_id, count(*) AS n, sum(residual - bias) / (count(*) + 10) AS bias FROM centred JOIN user_0 USING (user_id) GROUP BY 1
),
user_1 AS (
    SELECT user_id, count(*) AS n, sum(residual - bias) / (count(*) + 10) AS bias FROM centred JOIN product_1 USING (product_id) GROUP BY 1
),
product_2 AS (
    SELECT product_id, count(*) AS n, sum(residual - bias) / (count(*) + 10) AS bias FROM centred JOIN user_1 USING (user_id) GROUP BY 1
),
user_2 AS (
    SELECT user_id, count(*) AS n, sum(residual - bias) / (count(*) + 10) AS bias FROM centred JOIN product_2 USING (product_id) GROUP BY 1
),
product_3 AS (
    SELECT product_id, count(*) AS n, sum(residual - bias) / (count(*) + 10) AS bias FROM centred JOIN user_2 USING (user_id) GROUP BY 1
),
user_3 AS (
    SELECT user_id, count(*) AS n, sum(residual - bias) / (count(*) + 10) AS bias FROM centred JOIN product_3 USING (product_id) GROUP BY 1
),
product_4 AS (
    SELECT product_id, count(*) AS n, sum(residual - bias) / (count(*) + 10) AS bias FROM centred JOIN user_3 USING (user_id) GROUP BY 1
),
user_4 AS (
    SELECT user_id, count(*) AS n, sum(residual - bias) / (count(*) + 10) AS bias FROM centred JOIN product_4 USING (product_id) GROUP BY 1
),
product_5 AS (
    SELECT product_id, count(*) AS n, sum(residual - bias) / (count(*) + 10) AS bias FROM centred JOIN user_4 USING (user_id) GROUP BY 1
),
user_5 AS (
    SELECT user_id, count(*) AS n, sum(residual - bias) / (count(*) + 10) AS bias FROM centred JOIN product_5 USING (product_id) GROUP BY 1
)
SELECT 'user' AS kind, user_id AS owner_id, n AS rating_count, mean + bias AS adjusted_score FROM user_5, overall
UNION ALL
SELECT 'product', product_id, n, mean + bias FROM product_5, overall
