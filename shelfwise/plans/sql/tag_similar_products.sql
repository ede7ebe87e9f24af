WITH tagged AS (SELECT product_id, label, count(*) OVER (PARTITION BY product_id) AS n FROM product_labels WHERE kind = 'tag'),
pairs AS (
    SELECT a.product_id, b.product_id AS other_id, count(*)::INT AS shared_tags, count(*) / sqrt(a.n * b.n) AS score
    FROM tagged a JOIN tagged b ON a.label = b.label AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n
    HAVING 25 * count(*) * count(*) > 9 * a.n * b.n
)
SELECT product_id, other_id, row_number() OVER (PARTITION BY product_id ORDER BY round(score, 9) DESC, other_id)::INT AS pos,
    shared_tags, score
FROM pairs
