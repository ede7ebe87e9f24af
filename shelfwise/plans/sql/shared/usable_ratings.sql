-- The stored ratings with both ids and a finite score.
SELECT * FROM checked_ratings WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(score)
