WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS linked_id
    FROM usable AS one JOIN usable AS other ON len(one.vector) = len(other.vector) AND one.vec_id <> other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.95
), reachable AS (
    SELECT vec_id, vec_id AS reached_id FROM embeddings
    UNION
    SELECT reachable.vec_id, linked_id FROM reachable JOIN links ON reached_id = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(reached_id) AS component_id, vec_id = min(reached_id) AS kept
FROM reachable
GROUP BY vec_id
