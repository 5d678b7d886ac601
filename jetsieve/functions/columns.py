"""General helpers for building column expressions."""

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are taken literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(columns: Iterable[str], name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any of ``columns`` (case-insensitive)."""
    existing_names = {column.lower() for column in columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def total(terms: Iterable[Column]) -> Column:
    """Sum one or more expressions from left to right."""
    return reduce(operator.add, terms)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    Catalyst inlines a projected expression into every filter that references it, but not across a
    generator. An expensive parse that is validated afterwards therefore runs only once per row.
    """
    return F.explode(F.array(value))


def without_whole_stage_codegen(value: Column) -> Column:
    """Return ``value`` unchanged, but disable whole-stage codegen for the enclosing filter or projection.

    Whole-stage codegen compiles a very wide operator into one huge method, which the JIT optimises late and
    poorly. Operators that contain a lambda are excluded and compiled one expression at a time.
    """
    return F.transform(F.array(value), lambda x: x)[0]


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal of any length without a JVM call per element."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def bin_labels(edges: Sequence[float]) -> list[str]:
    return [f"({low}, {high}]" for low, high in pairwise(edges)]


def bin_label(value: Column, edges: Sequence[float]) -> Column:
    """Return the label of the right-closed bin containing ``value``, e.g. ``(10, 20]``, or null if out of range."""
    label_expr = F.when(value <= edges[0], F.lit(None))
    for high, label in zip(edges[1:], bin_labels(edges)):
        label_expr = label_expr.when(value <= high, label)
    return label_expr
