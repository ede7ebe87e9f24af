SELECT * FROM best_products
