"""Brute-force DuckDB SQL versions of the exact queries, which serve as a test oracle and a specification."""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, min(doc_id) OVER (PARTITION BY coalesce(text, '')) AS original_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM words
    QUALIFY place = 1 OR place + 3 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM (shingles JOIN sizes USING (doc_id)) a JOIN (shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION
    SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, n_shingles, min(other) AS component_id, original_id, min(other) = doc_id AS kept
FROM texts JOIN sizes USING (doc_id) JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles, original_id
"""

SEEN_BYTES_SQL = """
WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(coalesce(text, '')), '..') AS bytes FROM documents
), bytes AS (
    SELECT doc_id, len(bytes) AS n_bytes, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM texts
), strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS string
    FROM bytes
), judged AS (
    SELECT * EXCLUDE (string), place + 49 <= n_bytes AND min(doc_id) OVER (PARTITION BY string) < doc_id AS seen
    FROM strings
), covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(byte) FILTER (removed) AS n_removed, count(byte) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM words
), judged AS (
    SELECT * EXCLUDE (passage), place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
