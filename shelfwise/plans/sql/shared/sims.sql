-- One row per entry of the similar-product lists.
SELECT product_id, entry.product_id AS other_id, place::INT AS pos, entry.score AS sim
FROM product_recs, unnest(recs) WITH ORDINALITY AS listed (entry, place)
