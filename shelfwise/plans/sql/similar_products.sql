SELECT product_id, other_id, row_number() OVER (PARTITION BY product_id ORDER BY round(score, 9) DESC, other_id)::INT AS pos, score
FROM cosines
WHERE score > 0.6
