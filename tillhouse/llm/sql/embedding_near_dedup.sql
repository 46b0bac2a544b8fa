WITH RECURSIVE
usable AS (
    SELECT vec_id, label, [x::DOUBLE FOR x IN embedding IF isfinite(x)] AS vector
    FROM embeddings WHERE len(vector) = len(embedding) AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
