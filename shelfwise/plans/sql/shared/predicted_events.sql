-- The usable events with the stored model's prediction, null where it lacks a vector.
SELECT e.*, list_dot_product(u.features, p.features) AS prediction
FROM usable_events e
LEFT JOIN user_factors u USING (user_id)
LEFT JOIN product_factors p USING (product_id)
