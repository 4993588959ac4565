"""Brute-force DuckDB reference queries for testing the corpus queries expressible in SQL."""

# Connected components: map each `node` to the smallest node reachable from it.
# The edge table `links (a, b)` must contain both directions of every edge.
_COMPONENTS_CTE = """
reachable(node, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT links.b, other FROM reachable JOIN links ON links.a = node WHERE other < links.b
),
components AS (SELECT node, min(other) AS smallest FROM reachable GROUP BY node)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word) OVER ahead, lead(word, 2) OVER ahead, lead(word, 3) OVER ahead
    ) AS shingle
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 4 <= n
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle)
    WHERE x.doc_id <> y.doc_id GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)
),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON node = doc_id
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM vectors x JOIN vectors y ON x.vec_id <> y.vec_id
    WHERE CASE WHEN len(x.vector) = len(y.vector)
        THEN list_cosine_similarity(x.vector, y.vector) >= 0.95 END
),
counts AS (SELECT a AS vec_id, count(*) AS n FROM links GROUP BY a),
{_COMPONENTS_CTE}
SELECT vec_id, coalesce(n, 0) AS n_links, coalesce(smallest, vec_id) AS component_id,
    vec_id = component_id AS kept
FROM embeddings LEFT JOIN counts USING (vec_id) LEFT JOIN components ON node = vec_id
"""
