"""Label, prediction and loss expressions for a binary classifier that outputs logits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jetsieve.functions.columns import indicator

# The threshold applies to the logit, so predicting class 1 requires a probability above about 0.62.
LOGIT_THRESHOLD = 0.5


def recommendation_label(recommended: Column | str = "recommended") -> Column:
    """Return 1 for exactly ``yes`` and 0 for anything else, including other spellings and null."""
    return indicator(F.equal_null(recommended, F.lit("yes")))


def predicted_class(
    logit: Column, threshold: Column | float = LOGIT_THRESHOLD
) -> Column:
    """Return 1 if the logit is strictly above the threshold, otherwise 0."""
    return indicator(logit > threshold)


def probability(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def cross_entropy(logit: Column, label: Column) -> Column:
    """Compute binary cross-entropy, ``ln(1 + exp(logit)) - label * logit``, in a numerically stable form."""
    return F.greatest(logit, F.lit(0.0)) - label * logit + F.log1p(F.exp(-F.abs(logit)))
