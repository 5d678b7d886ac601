"""Unoptimized DuckDB reference queries that define the expected output of some corpus jobs."""

NEAREST_BY_INNER_PRODUCT = """
WITH vectors AS (
    SELECT vec_id, max(list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT)) AS weights
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    GROUP BY vec_id
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(q.weights, lambda x, i: x * c.weights[i])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""

WORDS_LEFT_WITHOUT_REPEATS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT *, CASE WHEN place + 12 <= n_words THEN string_agg(word, ' ') OVER thirteen END AS passage
    FROM words
    WINDOW thirteen AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeats AS (
    SELECT *, coalesce(passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS repeats
    FROM windows
), verdicts AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING) AS removed FROM repeats
)
SELECT texts.doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN verdicts USING (row_no)
GROUP BY row_no, texts.doc_id
"""
