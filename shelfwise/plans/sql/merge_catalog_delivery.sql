SELECT * EXCLUDE (line_no), if(product_id IN (SELECT product_id FROM products), 'replaced', 'inserted') AS outcome
FROM parsed_products
QUALIFY line_no = max(line_no) OVER (PARTITION BY product_id)
UNION ALL
SELECT *, 'kept' FROM products ANTI JOIN parsed_products USING (product_id)
