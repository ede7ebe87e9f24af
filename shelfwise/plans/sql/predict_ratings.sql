SELECT DISTINCT user_id, product_id, list_dot_product(u.features, p.features) AS prediction
FROM rating_events JOIN user_factors u USING (user_id) JOIN product_factors p USING (product_id)
