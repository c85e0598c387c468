"""DuckDB SQL for the two near-duplicate queries. Both compare all pairs, so they are only suitable for small tables."""

# Connected components: map each id to its smallest reachable id. Requires ``ids`` and ``links`` (edges in both directions).
_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM ids
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE ids AS (SELECT doc_id AS id FROM documents),
lowered AS (
    SELECT doc_id AS id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
worded AS (SELECT id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
words AS (SELECT id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT id, string_agg(word, ' ') OVER next_five AS shingle
    FROM words
    WINDOW next_five AS (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT id, count(shingle) AS n_shingles FROM ids LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (
    SELECT one.id, two.id AS other, count(*) AS n_shared
    FROM shingles one JOIN shingles two ON one.shingle = two.shingle AND one.id <> two.id
    GROUP BY ALL
),
links AS (
    SELECT shared.id, other
    FROM shared JOIN sizes one ON one.id = shared.id JOIN sizes two ON two.id = other
    WHERE 100 * n_shared >= 75 * (one.n_shingles + two.n_shingles - n_shared)
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, n_shingles, component_id, id = component_id AS kept FROM sizes JOIN components USING (id)
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE ids AS (SELECT vec_id AS id FROM embeddings),
usable AS MATERIALIZED (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT one.id, two.id AS other
    FROM usable one JOIN usable two ON one.label = two.label AND one.id <> two.id
    WHERE CASE WHEN len(one.vector) = len(two.vector) THEN list_cosine_similarity(one.vector, two.vector) >= 0.98 END
),
{_COMPONENTS_CTE}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id)
GROUP BY ALL
"""
