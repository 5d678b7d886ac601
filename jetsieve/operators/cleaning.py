"""Convert raw scraped records (string columns plus an ``attrs`` map) to the typed review table, without a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetsieve.functions.columns import any_of, without_whole_stage_codegen
from jetsieve.functions.conversions import (
    ISO_DATE,
    MONTH_AND_YEAR,
    WHOLE_NUMBER,
    TextFormat,
)
from jetsieve.functions.strings import split_prefix
from jetsieve.sources.parsed import ParseResult

SCRAPED_FIELDS = ("rating", "header", "author", "published", "place", "content")

# Output column names mapped to their labels on the review page.
TEXT_ATTRIBUTES = {
    "aircraft": "Aircraft",
    "traveller_type": "Type Of Traveller",
    "seat_type": "Seat Type",
    "route": "Route",
    "recommended": "Recommended",
}
DATE_ATTRIBUTES = {"date_flown": "Date Flown"}
SUB_RATINGS = {
    "seat_comfort": "Seat Comfort",
    "cabin_staff_service": "Cabin Staff Service",
    "food_beverages": "Food & Beverages",
    "ground_service": "Ground Service",
    "value_for_money": "Value For Money",
    "entertainment": "Inflight Entertainment",
}
# The Wi-Fi rating is excluded from the clean table.
ATTRIBUTES = (
    TEXT_ATTRIBUTES
    | DATE_ATTRIBUTES
    | SUB_RATINGS
    | {"wifi_connectivity": "Wifi & Connectivity"}
)
NOT_RATED = -1

# A review body usually starts with a flag such as "Trip Verified" or "Not Verified", followed by a pipe.
VERIFICATION_FLAG_SEPARATOR = "|"
VERIFICATION_KEYWORD = "Verified"
DEFAULT_VERIFICATION_FLAG = "Trip Verified"


def flatten_map(attributes: Column, labels: Mapping[str, str]) -> dict[str, Column]:
    """Extract one column per map key in ``labels`` (column name to key). Missing keys yield null."""
    return {name: attributes[label] for name, label in labels.items()}


def _typed_fields() -> dict[str, tuple[Column, TextFormat]]:
    """Return the raw string column and expected format of each field that needs type conversion."""
    attrs = F.col("attrs")
    groups = [
        ({"rating": F.col("rating")}, WHOLE_NUMBER),
        ({"published": F.col("published")}, ISO_DATE),
        (flatten_map(attrs, DATE_ATTRIBUTES), MONTH_AND_YEAR),
        (flatten_map(attrs, SUB_RATINGS), WHOLE_NUMBER),
    ]
    return {
        name: (text, text_format)
        for raw_cols, text_format in groups
        for name, text in raw_cols.items()
    }


def split_verification_flag(
    content: Column, keep_rest: bool = True
) -> tuple[Column, Column]:
    """Return the prefix before the first pipe (null if there is no pipe) and the body without its verification flag.

    A prefix that is not a flag stays in the body, and only the pipe is removed. If ``keep_rest`` is false, the
    body is truncated at the second pipe.
    """
    prefix, rest = split_prefix(content, VERIFICATION_FLAG_SEPARATOR, keep_rest)
    return prefix, F.when(
        ~prefix.contains(VERIFICATION_KEYWORD), F.concat(prefix, rest)
    ).otherwise(rest)


def not_rated_to_null(sub_rating: str) -> Column:
    """Replace the ``NOT_RATED`` sentinel in a sub-rating column with null so that aggregates ignore it."""
    return F.nullif(F.col(sub_rating), F.lit(NOT_RATED))


def rating_if_valid(required: Sequence[str]) -> Column:
    """Return a raw record's rating, or null if ``clean_reviews`` would reject the record."""
    violations = [
        *map(F.isnull, required),
        *(fmt.rejects(text) for text, fmt in _typed_fields().values()),
    ]
    return F.when(
        ~any_of(violations),
        without_whole_stage_codegen(WHOLE_NUMBER.convert(F.col("rating"))),
    )


def clean_reviews(
    raw_df: DataFrame, required: Sequence[str] | None = None, keep_rest: bool = True
) -> ParseResult:
    """Cast the scraped fields, flatten ``attrs`` and strip the verification flag from ``content``.

    Records with a null in a ``required`` column (all columns by default) are rejected as ``incomplete``, and
    records that fail type conversion as ``unconvertible``; ``bad_fields`` lists the offending columns.
    Attributes are flattened within each row, so they cannot be assigned to the wrong review.
    """
    fields = _typed_fields()
    null_checks = {name: F.isnull(name) for name in required or raw_df.columns}
    format_checks = {name: fmt.rejects(text) for name, (text, fmt) in fields.items()}
    is_incomplete = any_of(null_checks.values())
    is_rejected = without_whole_stage_codegen(is_incomplete) | any_of(
        format_checks.values()
    )

    typed_cols = {name: fmt.convert(text) for name, (text, fmt) in fields.items()}
    typed_cols |= {
        "rating": without_whole_stage_codegen(typed_cols["rating"]),
        "content": split_verification_flag(F.col("content"), keep_rest)[1],
    }
    valid_df = raw_df.where(~is_rejected).withColumns(
        flatten_map(F.col("attrs"), TEXT_ATTRIBUTES) | typed_cols
    )
    rejection_cols = {
        "reason": F.when(is_incomplete, "incomplete").otherwise("unconvertible"),
        "bad_fields": F.when(
            is_incomplete, _join_matching_names(null_checks)
        ).otherwise(_join_matching_names(format_checks)),
    }
    return ParseResult(
        rows=valid_df.drop("attrs").fillna(NOT_RATED, list(SUB_RATINGS)),
        rejected=raw_df.where(is_rejected).withColumns(rejection_cols),
    )


def clean_extracted(records: DataFrame) -> ParseResult:
    """Clean records extracted from pages. Incomplete records are dropped, so only unconvertible ones are rejected."""
    return clean_reviews(
        records.dropna(subset=list(SCRAPED_FIELDS)), required=SCRAPED_FIELDS
    )


def _join_matching_names(conditions: dict[str, Column]) -> Column:
    return F.concat_ws(
        ",", *(F.when(conditions[name], name) for name in sorted(conditions))
    )
