-- The stored model's prediction for every user and product.
SELECT user_id, product_id, list_dot_product(u.features, p.features) AS score FROM user_factors u, product_factors p
