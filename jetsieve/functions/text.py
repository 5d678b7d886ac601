"""Word extraction and tokenisation. Null text yields an empty array."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jetsieve.functions.strings import WHITESPACE_PATTERN

# WordNet POS tags keyed by the first letter of the Penn Treebank tag; all other tags default to noun.
WORDNET_POS_TAGS = {"J": "a", "V": "v", "R": "r"}
NOUN = "n"

# Punctuation emitted as separate tokens, and punctuation that only acts as a delimiter.
_KEPT_PUNCTUATION = "'.,()!?"
_DROPPED_PUNCTUATION = ";:"

_WORD_PATTERN = r"[\p{L}\p{Nd}]++(?:['-][\p{L}\p{Nd}]++)*+"
_BASIC_TOKEN_PATTERN = f"[^{WHITESPACE_PATTERN}{_KEPT_PUNCTUATION}{_DROPPED_PUNCTUATION}]++|[{_KEPT_PUNCTUATION}]"


def strip_tags(text: Column) -> Column:
    """Remove markup tags, matched from each ``<`` through the next ``>`` on the same line."""
    # The second alternative skips the rest of a line with no closing ">", which keeps matching linear-time.
    stripped = F.regexp_replace(text, r"<[^>\n]*+>|(<[^>\n]*+)", "$1")
    return F.when(text.contains("<"), stripped).otherwise(text)


def strip_digits(text: Column) -> Column:
    """Remove all Unicode decimal digits."""
    return F.regexp_replace(text, r"\p{Nd}++", "")


def find_words(text: Column, without_digits: bool = False) -> Column:
    """Strip markup and extract lowercase alphanumeric words, allowing single internal hyphens or apostrophes."""
    plain = strip_tags(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(
        F.lower(strip_digits(plain) if without_digits else plain),
        F.lit(_WORD_PATTERN),
        0,
    )


def basic_tokens(text: Column) -> Column:
    """Lowercase and tokenise on whitespace and punctuation, dropping double quotes and ``<br />``."""
    unquoted = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit('"'))
    return F.regexp_extract_all(
        F.replace(unquoted, F.lit("<br />"), F.lit(" ")), F.lit(_BASIC_TOKEN_PATTERN), 0
    )


def word_class(tag: Column) -> Column:
    """Map a Penn Treebank tag to the WordNet POS tag used in a lexicon's lemma lists."""
    cases = [
        F.when(tag.startswith(prefix), pos) for prefix, pos in WORDNET_POS_TAGS.items()
    ]
    return F.coalesce(*cases, F.lit(NOUN))
