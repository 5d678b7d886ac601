"""Parse and format friend lists: a user id, a tab, then comma-separated ids. Suggestions use the same format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetsieve.functions.columns import with_optimizer_barrier
from jetsieve.sources.parsed import ParseResult

_WHITESPACE_PATTERN = r"[ \n\x0B\f\r]*+"
_ID_PATTERN = "[+-]?+[0-9]++"
# Every id of up to 18 digits fits in a bigint.
_SHORT_ID_PATTERN = "[+-]?+[0-9]{1,18}+"


def _matches_list_format(line: Column, id_pattern: str) -> Column:
    item_pattern = f"{_WHITESPACE_PATTERN}(?:{id_pattern}{_WHITESPACE_PATTERN})?+"
    return line.rlike(
        rf"\A{_WHITESPACE_PATTERN}{id_pattern}{_WHITESPACE_PATTERN}\t{item_pattern}(?:,{item_pattern})*+(?:\t|\z)"
    )


def parse_friend_lists(lines: DataFrame) -> ParseResult:
    """Parse ``line`` into ``user_id`` and ``friends``, preserving the order of ids and any duplicates.

    Blank items and lines without a tab are skipped, and fields after the second are ignored. A line is rejected if
    any item is not a 64-bit integer.
    """
    line = F.col("line")
    ids = F.regexp_extract_all(
        F.substring_index(line, "\t", 2), F.lit(_ID_PATTERN), 0
    ).try_cast("array<bigint>")
    is_valid = _matches_list_format(line, _SHORT_ID_PATTERN) | (
        _matches_list_format(line, _ID_PATTERN) & F.forall(ids, F.isnotnull)
    )
    parsed_columns = {
        "user_id": F.get("ids", 0),
        "friends": F.slice("ids", 2, F.size("ids")),
    }
    valid_df = lines.withColumn(
        "ids", with_optimizer_barrier(F.when(is_valid, ids))
    ).dropna(subset=["ids"])
    return ParseResult(
        rows=valid_df.withColumns(parsed_columns).drop("line", "ids"),
        rejected=lines.where(line.contains("\t") & ~is_valid),
    )


def find_users_without_list(lines: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each line that contains only an id."""
    id_only_lines = lines.where(
        F.col("line").rlike(
            rf"\A{_WHITESPACE_PATTERN}{_ID_PATTERN}{_WHITESPACE_PATTERN}\z"
        )
    )
    return id_only_lines.select(
        F.col("line").try_cast("bigint").alias("user_id")
    ).dropna()


def format_id_list(user_id: Column, ids: Column) -> Column:
    """Format ``user_id`` and ``ids`` as a friend list line."""
    return F.concat(
        user_id.cast("string"),
        F.lit("\t"),
        F.array_join(ids.cast("array<string>"), ","),
    )
