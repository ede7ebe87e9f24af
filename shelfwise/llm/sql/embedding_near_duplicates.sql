WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS embedding
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.embedding) = len(b.embedding) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.embedding, b.embedding) >= 0.98
),
reached AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.other_id
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = components.vec_id) AS n_links,
    component_id,
    vec_id = component_id AS kept
FROM (SELECT vec_id, min(other_id) AS component_id FROM reached GROUP BY ALL) components
