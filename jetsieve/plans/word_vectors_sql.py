"""DuckDB reference queries for the word vector jobs expressible in SQL. Tests compare job output against them."""

from jetsieve.plans.points_sql import NUMBER_PATTERN
from jetsieve.plans.text_sql import BODY_CTES, SPACE_PATTERN

WORD_VECTORS_SQL = f"""
SELECT pieces[1] AS word, line_no,
    [CASE WHEN p = '.' THEN 0 WHEN regexp_full_match(p, '{NUMBER_PATTERN}') THEN TRY_CAST(p AS FLOAT) END
        FOR p IN pieces[2:]] AS vector
FROM (SELECT line_no, regexp_extract_all(line, '[^{SPACE_PATTERN}]+') AS pieces FROM vector_lines)
WHERE len(pieces) = 301 AND len([x FOR x IN vector IF isfinite(x)]) = 300
QUALIFY line_no = max(line_no) OVER (PARTITION BY word)
"""

_EMBEDDING_CTES = f"{BODY_CTES}, vectors AS ({WORD_VECTORS_SQL})"

EMBEDDING_TABLE_SQL = f"""
WITH {_EMBEDDING_CTES}
SELECT token_id, token, word IS NOT NULL AS has_vector, coalesce(vector, list_resize([]::FLOAT[], 300, 0)) AS vector
FROM vocabulary LEFT JOIN vectors ON word = token
"""

WORDS_WITHOUT_VECTOR_SQL = f"""
WITH {_EMBEDDING_CTES}
SELECT token, token_id, freq, freq / (SELECT nullif(sum(freq), 0) FROM vocabulary) AS corpus_share
FROM vocabulary ANTI JOIN vectors ON word = token
"""

MEAN_REVIEW_VECTORS_SQL = f"""
WITH {_EMBEDDING_CTES},
matched AS (SELECT id, token, vector FROM bodies LEFT JOIN bodies_tokens USING (id) LEFT JOIN vectors ON word = token),
sizes AS (SELECT id, count(token)::INT AS n_tokens, count(vector)::INT AS n_found FROM matched GROUP BY id),
sums AS (
    SELECT id, i, coalesce(sum(x::DOUBLE), 0) AS total
    FROM (SELECT id, unnest(range(300)) AS i, unnest(vector) AS x FROM matched) GROUP BY id, i
)
SELECT id AS review_id, n_tokens, n_found, list(total / greatest(n_tokens, 1) ORDER BY i) AS vector
FROM sizes JOIN sums USING (id) GROUP BY id, n_tokens, n_found
"""
