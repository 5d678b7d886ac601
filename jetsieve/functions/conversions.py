"""Strict string parsing and type conversions. None of them raises on malformed input."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_YEAR = "(?!0000)[0-9]{4}"


class TextFormat(NamedTuple):
    """The accepted string format of a value: a regular expression, a target type and an optional date pattern.

    Validation and conversion are separate, so a filter followed by a projection evaluates each only once.
    """

    pattern: str
    data_type: str
    date_layout: str | None = None

    def rejects(self, text: Column) -> Column:
        """Return true for malformed text, and false for valid text or null."""
        is_valid = text.rlike(rf"\A{self.pattern}\z")
        if self.data_type == "date":
            is_valid = F.when(is_valid, self.convert(text).isNotNull()).when(
                text.isNotNull(), False
            )
        return is_valid.eqNullSafe(False)

    def convert(self, text: Column) -> Column:
        """Convert text that has passed validation to the target type."""
        return (
            F.try_to_date(text, self.date_layout)
            if self.date_layout
            else text.try_cast(self.data_type)
        )


WHOLE_NUMBER = TextFormat(" *+[0-9]{1,9} *+", "int")
ISO_DATE = TextFormat(f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}", "date")
MONTH_AND_YEAR = TextFormat(f"{_MONTH} {_YEAR}", "date", "MMMM yyyy")


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return number.isNotNull() & (F.abs(number) < math.inf)


def nan_to_null(number: Column) -> Column:
    return F.when(~F.isnan(number), number)
