"""Distance metrics and vector arithmetic.

A ``Metric`` computes the distance between two points from their coordinate differences. It takes one column per
coordinate, so it compiles to scalar arithmetic. The other functions take array columns.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from jetsieve.functions.columns import total
from jetsieve.functions.conversions import is_finite

Metric = Callable[[Sequence[Column]], Column]

# Differences below this fraction of the variance are treated as floating-point error.
ROUNDING_TOLERANCE = 1e-12


def squared_euclidean(deltas: Sequence[Column]) -> Column:
    return total(delta * delta for delta in deltas)


def summed_difference(deltas: Sequence[Column]) -> Column:
    """Compute the Manhattan distance."""
    return total(map(F.abs, deltas))


def largest_difference(deltas: Sequence[Column]) -> Column:
    """Compute the Chebyshev distance."""
    return F.greatest(F.lit(0.0), *map(F.abs, deltas))


def axis_difference(axis: int) -> Metric:
    """Return a metric for the distance along a single 0-based axis."""
    return lambda deltas: F.abs(deltas[axis])


def quadratic_form(matrix: Sequence[Sequence[Fraction | float]]) -> Metric:
    """Return the metric ``d^T M d``. ``Fraction`` entries are applied by division to avoid rounding them first."""

    def apply_weight(weight: Fraction | float, product: Column) -> Column:
        if isinstance(weight, Fraction):
            return product * weight.numerator / weight.denominator
        return product * weight

    upper_triangle = {
        (i, j): matrix[i][j] if i == j else matrix[i][j] + matrix[j][i]
        for i in range(len(matrix))
        for j in range(i, len(matrix))
    }
    return lambda deltas: total(
        apply_weight(w, deltas[i] * deltas[j])
        for (i, j), w in upper_triangle.items()
        if w
    )


def is_complete_vector(vector: Column, size: int) -> Column:
    """Check that the vector has exactly ``size`` components and that all are finite."""
    return (F.size(vector) == size) & F.forall(vector, is_finite)


def subtract(vector: Column, other: Column) -> Column:
    return F.zip_with(vector, other, lambda a, b: a - b)


def squared_norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def principal_axis_2d(
    var_x: Column, var_y: Column, cov_xy: Column
) -> tuple[Column, Column]:
    """Return the unit vector of greatest variance, signed so that its first non-zero component is positive.

    Both components are null if the eigenvalues are equal, since the principal axis is then undefined.
    """
    is_correlated = F.abs(cov_xy) > ROUNDING_TOLERANCE * F.sqrt(var_x) * F.sqrt(var_y)
    angle = F.atan2(2 * cov_xy, var_x - var_y) / 2
    tolerance = ROUNDING_TOLERANCE * (var_x + var_y)
    is_x_dominant = var_x - var_y > tolerance
    is_y_dominant = var_y - var_x > tolerance
    return (
        F.when(is_correlated, F.cos(angle))
        .when(is_x_dominant, 1.0)
        .when(is_y_dominant, 0.0),
        F.when(is_correlated, F.sin(angle))
        .when(is_x_dominant, 0.0)
        .when(is_y_dominant, 1.0),
    )
