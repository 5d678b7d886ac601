"""DuckDB reference queries over the input tables, used by the tests to verify the text jobs."""

from jetsieve.plans.reviews_sql import CLEANING_CTES

SPACE_PATTERN = r"\t-\r\x85\pZ"

_LABEL_EXPR = "(recommended IS NOT DISTINCT FROM 'yes')::INT AS label"


def _tokenize_sql(column: str) -> str:
    cleaned_expr = f"""regexp_replace(replace(lower(coalesce({column}, '')), '"', ''), '<br />|;|:', ' ', 'g')"""
    return rf"regexp_extract_all(regexp_replace({cleaned_expr}, '([''.,()!?])', ' \1 ', 'g'), '[^{SPACE_PATTERN}]+')"


def _extract_words_sql(column: str, without_digits: bool = False) -> str:
    cleaned_expr = f"regexp_replace(coalesce({column}, ''), '<.*?>', '', 'g')"
    if without_digits:
        cleaned_expr = rf"regexp_replace({cleaned_expr}, '\p{{Nd}}', '', 'g')"
    return rf"regexp_extract_all(lower({cleaned_expr}), '[\pL\p{{Nd}}]+([''-][\pL\p{{Nd}}]+)*')"


_LEMMAS_CTE = """
lemmas AS (
    SELECT word, coalesce([e.lemma FOR e IN lemmas IF e.pos = class AND e.lemma IS NOT NULL][1], word) AS lemma
    FROM (
        SELECT *, CASE tag[1] WHEN 'J' THEN 'a' WHEN 'V' THEN 'v' WHEN 'R' THEN 'r' ELSE 'n' END AS class FROM lexicon
    )
    WHERE in_dictionary AND NOT is_stopword
)"""


def _normalization_ctes(
    name: str, source: str, without_digits: bool = False, fallback: str = ""
) -> str:
    """Build CTEs ``<name>(id, text, n_words)`` and ``<name>_tokens(id, token, place)`` from ``source(id, raw)``."""
    return f"""
{name} AS (
    SELECT id, coalesce(string_agg(lemma, ' ' ORDER BY place), '{fallback}') AS text, count(lemma)::INT AS n_words
    FROM ({source})
    LEFT JOIN (
        SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT id, {_extract_words_sql("raw", without_digits)} AS words FROM ({source}))
    ) USING (id)
    LEFT JOIN lemmas USING (word)
    GROUP BY id
),
{name}_tokens AS (
    SELECT id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT id, {_tokenize_sql("text")} AS tokens FROM {name})
)"""


def _vocabulary_cte(token_source: str) -> str:
    return f"""
vocabulary AS (
    SELECT token, row_number() OVER (ORDER BY count(*) DESC, token) AS token_id, count(*) AS freq
    FROM {token_source} WHERE token <> '<unk>' GROUP BY token
    UNION ALL SELECT '<unk>', 0, 0
)"""


def _encode_tokens_sql(cte_name: str) -> str:
    return f"""(
    SELECT id, text, coalesce(list(coalesce(token_id, 0) ORDER BY place) FILTER (place IS NOT NULL), []) AS ids,
        coalesce(string_agg(token, ' ' ORDER BY place), '') AS decoded
    FROM {cte_name} LEFT JOIN {cte_name}_tokens USING (id) LEFT JOIN vocabulary USING (token) GROUP BY id, text)"""


_BODIES_SUBQUERY = "SELECT review_id AS id, content AS raw FROM review_texts"
_HEADERS_SUBQUERY = "SELECT review_id AS id, header AS raw FROM review_texts"
_SCRAPES_SUBQUERY = "SELECT DISTINCT struct_pack(review_id, scraped_at) AS id, content AS raw FROM clean"

BODY_CTES = f"{_LEMMAS_CTE}, {_normalization_ctes('bodies', _BODIES_SUBQUERY)}, {_vocabulary_cte('bodies_tokens')}"

NORMALIZED_BODIES_SQL = (
    f"WITH {BODY_CTES} SELECT id AS review_id, text, n_words FROM bodies"
)

NORMALIZED_BODIES_WITHOUT_DIGITS_SQL = f"""
WITH {_LEMMAS_CTE}, {_normalization_ctes("bodies", _BODIES_SUBQUERY, without_digits=True)}
SELECT id AS review_id, text, n_words FROM bodies
"""

BASIC_TOKENS_SQL = f"SELECT review_id, {_tokenize_sql('content')} AS tokens, len(tokens)::INT AS n_tokens FROM review_texts"

OUT_OF_DICTIONARY_WORDS_SQL = f"""
SELECT word, in_dictionary IS NOT NULL AS in_lexicon, count(*) AS freq, count(DISTINCT review_id) AS n_reviews
FROM (SELECT review_id, unnest({_extract_words_sql("content")}) AS word FROM review_texts) LEFT JOIN lexicon USING (word)
WHERE NOT coalesce(in_dictionary OR is_stopword, false) GROUP BY ALL
"""

VOCABULARY_SQL = f"WITH {BODY_CTES} SELECT * FROM vocabulary"

RAW_VOCABULARY_SQL = f"""
WITH raw_tokens AS (SELECT unnest({_tokenize_sql("content")} || {_tokenize_sql("header")}) AS token FROM review_texts),
{_vocabulary_cte("raw_tokens")}
SELECT * FROM vocabulary
"""

TOKENIZED_REVIEWS_SQL = f"""
WITH {BODY_CTES}
SELECT review_id, header, text AS content, rating, recommended, ids AS token_ids
FROM review_texts JOIN {_encode_tokens_sql("bodies")} ON id = review_id
"""

RELOADED_REVIEWS_SQL = f"""
WITH {BODY_CTES}
SELECT review_id, ids AS token_ids, decoded, {_LABEL_EXPR} FROM review_texts JOIN {_encode_tokens_sql("bodies")} ON id = review_id
"""

TOKENIZED_TWO_FIELDS_SQL = f"""
WITH {_LEMMAS_CTE},
{_normalization_ctes("bodies", _BODIES_SUBQUERY, fallback="flight")},
{_normalization_ctes("headers", _HEADERS_SUBQUERY, fallback="flight")},
{_vocabulary_cte("(FROM bodies_tokens UNION ALL FROM headers_tokens)")}
SELECT review_id, h.text AS header, b.text AS content, rating, recommended, b.ids AS content_ids, h.ids AS header_ids
FROM review_texts JOIN {_encode_tokens_sql("bodies")} b ON b.id = review_id JOIN {_encode_tokens_sql("headers")} h ON h.id = review_id
"""

RELOADED_TWO_FIELDS_SQL = f"""
SELECT review_id, content_ids, header_ids, array_to_string({_tokenize_sql("content")}, ' ') AS content,
    array_to_string({_tokenize_sql("header")}, ' ') AS header, {_LABEL_EXPR}
FROM ({TOKENIZED_TWO_FIELDS_SQL})
"""

PADDED_BATCHES_SQL = f"""
SELECT review_id, batch_no,
    list_resize(content_ids, max(len(content_ids)) OVER batch, 0) AS content_ids,
    len(content_ids)::INT AS content_length,
    list_resize(header_ids, max(len(header_ids)) OVER batch, 0) AS header_ids,
    len(header_ids)::INT AS header_length,
    {_LABEL_EXPR}
FROM (SELECT *, (row_number() OVER (ORDER BY review_id) - 1) // 512 AS batch_no FROM ({TOKENIZED_TWO_FIELDS_SQL}))
WINDOW batch AS (PARTITION BY batch_no)
"""

ENCODED_SCRAPES_SQL = f"""
WITH {BODY_CTES}, {CLEANING_CTES}, {_normalization_ctes("scrapes", _SCRAPES_SUBQUERY)}
SELECT id.review_id, id.scraped_at, ids AS token_ids, len([n FOR n IN ids IF n = 0])::INT AS n_unknown
FROM {_encode_tokens_sql("scrapes")}
"""
