"""Brute-force DuckDB reference implementations of the `queries` that can be expressed in SQL."""

_WORDS = r"coalesce(regexp_extract_all({}, '[^\x20\x09-\x0D]+'), [])"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_FINITE = "len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"
# Connected components over `nodes` (id) and `links` (id, other). `links` must list each edge in both directions.
_COMPONENTS = """
reached AS (
    SELECT id, id AS origin FROM nodes
    UNION SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
),
components AS (SELECT id, min(origin) AS component_id FROM reached GROUP BY id)"""

JACCARD_CLASSES = f"""
WITH RECURSIVE texts AS (SELECT doc_id AS id, {_WORDS.format(_LOWERED)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT id, unnest(list_transform(range(greatest(len(words) - 4, 1)),
                                              lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingle
    FROM texts WHERE len(words) > 0
),
nodes AS (SELECT id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
pairs AS (SELECT a.id, b.id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT id, other FROM (
        SELECT pairs.*, a.size + b.size - shared AS united
        FROM pairs JOIN nodes a ON a.id = pairs.id JOIN nodes b ON b.id = other
    ) WHERE 100 * shared >= 75 * united
),
{_COMPONENTS}
SELECT id AS doc_id, size AS n_shingles, component_id FROM nodes JOIN components USING (id)"""

EMBEDDING_DEDUP = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
usable AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE {_FINITE} AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
),
{_COMPONENTS}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY id, component_id"""

SUBSTRING_DEDUP = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start, len(words) AS n_words,
           unnest(list_transform(range(len(words)), lambda i: array_to_string(words[i + 1:i + 20], ' '))) AS passage
    FROM texts
),
judged AS (
    SELECT doc_id, word, start,
           start + 20 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1 AS repeats
    FROM places
),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY start ROWS 19 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY start) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

TOP_INNER_PRODUCTS = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings WHERE {_FINITE}
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""
