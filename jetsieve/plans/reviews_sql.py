"""DuckDB reference queries over the input tables, used by the tests to verify the review jobs."""

from jetsieve.operators.cleaning import ATTRIBUTES, SUB_RATINGS, TEXT_ATTRIBUTES

_NULLABLE_COLUMNS = (
    "attrs",
    "author",
    "content",
    "header",
    "place",
    "published",
    "rating",
)
_MONTH_YEAR_PATTERN = "(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{4}"
_CLEAN_COLUMN_TYPES = {
    "review_id": "bigint",
    "scraped_at": "timestamp_ntz",
    "airline": "string",
    "rating": "int",
    "header": "string",
    "author": "string",
    "published": "date",
    "place": "string",
    "content": "string",
    **dict.fromkeys(TEXT_ATTRIBUTES, "string"),
    "date_flown": "date",
    **dict.fromkeys(SUB_RATINGS, "int"),
}


def _format_and_join(template: str, names, separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in names)


def _parse_int_sql(raw_expr: str) -> tuple[str, str]:
    return (
        raw_expr,
        f"CASE WHEN regexp_full_match({raw_expr}, ' *[0-9]{{1,9}} *') THEN TRY_CAST({raw_expr} AS INT) END",
    )


def _parse_date_sql(raw_expr: str, pattern: str, date_format: str) -> tuple[str, str]:
    is_date = f"regexp_full_match({raw_expr}, '{pattern}') AND NOT contains({raw_expr}, '0000')"
    return (
        raw_expr,
        f"CASE WHEN {is_date} THEN try_strptime({raw_expr}, '{date_format}')::DATE END",
    )


_CONVERSIONS = {
    "rating": _parse_int_sql("rating"),
    "published": _parse_date_sql("published", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    "date_flown": _parse_date_sql("attrs['Date Flown']", _MONTH_YEAR_PATTERN, "%B %Y"),
    **{
        name: _parse_int_sql(f"attrs['{attr_key}']")
        for name, attr_key in SUB_RATINGS.items()
    },
}
_CONVERSION_FAILURE_EXPRS = ", ".join(
    f"CASE WHEN {raw_expr} IS NOT NULL AND ({parsed_expr}) IS NULL THEN '{name}' END"
    for name, (raw_expr, parsed_expr) in sorted(_CONVERSIONS.items())
)
_CLEAN_COLUMN_EXPRS = {
    "content": "coalesce(CASE WHEN contains(prefix, 'Verified') THEN rest END, prefix || rest, content)",
    **{name: f"attrs['{attr_key}']" for name, attr_key in TEXT_ATTRIBUTES.items()},
    **{name: parsed_expr for name, (_, parsed_expr) in _CONVERSIONS.items()},
    **{name: f"coalesce({_CONVERSIONS[name][1]}, -1)" for name in SUB_RATINGS},
}

CLEANING_CTES = f"""
checked AS (
    SELECT *,
        concat_ws(',', {_format_and_join("CASE WHEN {0} IS NULL THEN '{0}' END", _NULLABLE_COLUMNS)}) AS missing,
        concat_ws(',', {_CONVERSION_FAILURE_EXPRS}) AS broken,
        CASE WHEN contains(content, '|') THEN split_part(content, '|', 1) END AS prefix,
        substr(content, strpos(content, '|') + 1) AS rest
    FROM raw_reviews
),
clean AS (
    SELECT {", ".join(f"{_CLEAN_COLUMN_EXPRS.get(name, name)} AS {name}" for name in _CLEAN_COLUMN_TYPES)}
    FROM checked WHERE missing = '' AND broken = ''
),
latest AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY scraped_at DESC) = 1)"""

_IS_RECOMMENDED_EXPR = "(recommended IS NOT DISTINCT FROM 'yes')::INT"

CLEAN_REVIEWS_SQL = f"WITH {CLEANING_CTES} SELECT * FROM clean"

REJECTED_REVIEWS_SQL = f"""
WITH {CLEANING_CTES}
SELECT review_id, scraped_at, airline, if(missing <> '', 'incomplete', 'unconvertible') AS reason,
    if(missing <> '', missing, broken) AS bad_fields
FROM checked WHERE missing <> '' OR broken <> ''
"""

LATEST_REVIEWS_SQL = f"""
WITH {CLEANING_CTES}
SELECT review_id, scraped_at, first_scraped_at, airline, rating, header, content, recommended, published
FROM latest JOIN (SELECT review_id, min(scraped_at) AS first_scraped_at FROM clean GROUP BY ALL) USING (review_id)
"""

_COLUMN_COUNTS_SUBQUERY = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows, "
    f"count({f'nullif({name}, -1)' if name in SUB_RATINGS else name}) AS n_filled FROM clean"
    for name, data_type in _CLEAN_COLUMN_TYPES.items()
)

REVIEW_COLUMN_PROFILE_SQL = f"""
WITH {CLEANING_CTES}
SELECT column_name, data_type, n_rows, n_rows - n_filled AS n_missing, n_filled FROM ({_COLUMN_COUNTS_SUBQUERY})
"""

REVIEW_PREVIEW_SQL = f"""
WITH {CLEANING_CTES}
SELECT row_number() OVER (ORDER BY airline, published DESC, review_id, scraped_at)::INT AS sort_pos,
    review_id, airline, published, rating, header, content, recommended
FROM clean QUALIFY sort_pos <= 5
"""

ATTRIBUTE_KEY_PROFILE_SQL = """
WITH entries AS (
    SELECT airline, unnest(map_keys(attrs)) AS attr_key, unnest(map_values(attrs)) AS attr_value FROM raw_reviews
)
SELECT airline, attr_key, count(*) AS n_rows, count(attr_value) AS n_filled,
    count(DISTINCT attr_value) AS n_values, any_value(scrapes) - count(*) AS n_absent
FROM entries JOIN (SELECT airline, count(*) AS scrapes FROM raw_reviews GROUP BY ALL) USING (airline)
GROUP BY airline, attr_key
"""

_ATTRIBUTE_COLUMN_EXPRS = ", ".join(
    f"attrs['{attr_key}'] AS {name}" for name, attr_key in ATTRIBUTES.items()
)

FLATTENED_ATTRIBUTES_SQL = f"""
SELECT review_id, scraped_at, {_ATTRIBUTE_COLUMN_EXPRS},
    coalesce(list_sort([k FOR k IN map_keys(attrs) IF k NOT IN {tuple(ATTRIBUTES.values())}]), []) AS other_keys
FROM raw_reviews
"""

VERIFICATION_PREFIXES_SQL = f"""
WITH {CLEANING_CTES}
SELECT prefix, coalesce(prefix, 'Trip Verified') AS flag, count(*) AS n FROM checked WHERE missing = '' GROUP BY ALL
"""

REPAIRED_SPLITS_SQL = f"""
WITH {CLEANING_CTES}
SELECT DISTINCT review_id, scraped_at, prefix, prefix || rest AS content
FROM checked WHERE NOT contains(prefix, 'Verified')
"""

AIRLINE_SCORECARD_SQL = f"""
WITH {CLEANING_CTES}
SELECT airline, count(*) AS reviews, avg(rating) AS mean_rating, avg({_IS_RECOMMENDED_EXPR}) AS recommend_rate,
    {_format_and_join("avg(nullif({0}, -1)) AS {0}", SUB_RATINGS)}
FROM latest GROUP BY ROLLUP (airline)
"""

_COHORTS_SUBQUERY = _format_and_join(
    "SELECT '{0}' AS dimension, {0}::VARCHAR AS category, recommended FROM dated",
    ["seat_type", "traveller_type", "place", "rating", "flown_year"],
    " UNION ALL ",
)

REVIEW_COHORT_RATES_SQL = f"""
WITH {CLEANING_CTES},
dated AS (SELECT *, year(date_flown) AS flown_year FROM latest)
SELECT dimension, category, count(*) AS total, sum({_IS_RECOMMENDED_EXPR})::BIGINT AS positive, avg({_IS_RECOMMENDED_EXPR}) AS rate
FROM ({_COHORTS_SUBQUERY}) GROUP BY ALL
"""

_IMPUTED_RATING_EXPRS = _format_and_join(
    "coalesce(nullif({0}, -1), median(nullif({0}, -1)) OVER (PARTITION BY airline), "
    "median(nullif({0}, -1)) OVER ())::DOUBLE AS {0}",
    SUB_RATINGS,
)

IMPUTED_SUB_RATINGS_SQL = f"""
WITH {CLEANING_CTES}
SELECT review_id, airline, {_IMPUTED_RATING_EXPRS}, {_format_and_join("({0} = -1)::INT", SUB_RATINGS, " + ")} AS n_missing FROM latest
"""
