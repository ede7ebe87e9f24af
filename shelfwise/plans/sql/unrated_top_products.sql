SELECT * FROM best_unrated_products
