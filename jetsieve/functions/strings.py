"""Helpers for trimming and splitting scraped text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a string and as regular expressions.
WHITESPACE_CHARS = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"


def trim_chars(text: Column, chars: str = WHITESPACE_CHARS) -> Column:
    """Remove any of ``chars`` from both ends."""
    return F.btrim(text, F.lit(chars))


def split_prefix(
    text: Column, separator: str, keep_rest: bool = True
) -> tuple[Column, Column]:
    """Split on the first separator without trimming. Return ``(null, text)`` if there is no separator.

    If ``keep_rest`` is false, the second part ends at the next separator.
    """
    prefix = F.when(text.contains(separator), F.substring_index(text, separator, 1))
    rest = F.substr(text, F.coalesce(F.length(prefix) + len(separator), F.lit(0)) + 1)
    return prefix, rest if keep_rest else F.substring_index(rest, separator, 1)


def extract_parenthesized(text: Column) -> Column:
    """Extract the last parenthesised substring of the first line that has one, without outer parentheses, or null."""
    extracted = F.regexp_extract(text, r"(?dm)^.*(\(.*\))", 1)
    return trim_chars(F.nullif(extracted, F.lit("")), "()")
