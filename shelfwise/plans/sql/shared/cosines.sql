-- The cosine of every ordered pair of different products with non-zero vectors.
WITH directed AS (SELECT *, sqrt(list_dot_product(features, features)) AS norm FROM product_factors WHERE norm > 0)
SELECT a.product_id, b.product_id AS other_id, list_dot_product(a.features, b.features) / (a.norm * b.norm) AS score
FROM directed a, directed b
WHERE a.product_id <> b.product_id
