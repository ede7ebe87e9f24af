-- Each product's distinct categories and tags.
WITH split AS (
    SELECT product_id, 'category' AS kind, unnest(string_split(categories, '|')) AS padded FROM products
    UNION ALL SELECT product_id, 'tag', unnest(string_split(tags, '|')) FROM products
)
SELECT DISTINCT product_id, kind, regexp_replace(padded, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS label
FROM split
WHERE label <> ''
