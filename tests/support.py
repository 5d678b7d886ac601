"""Test helpers for writing input tables and comparing results."""

import math
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jetsieve.sources import versions
from jetsieve.sources.tables import SCHEMAS, table_path


def write_rows(path, table_name: str, rows) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir, **tables) -> str:
    for name, rows in tables.items():
        write_rows(table_path(data_dir, name), name, rows)
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return pa.table(conn.sql(sql))


def _sort_key(value):
    """Return a sort key with float and list values last, so rounding errors cannot misalign the compared rows."""
    if isinstance(value, tuple):
        inexact_values = [v for v in value if isinstance(v, float | list)]
        return [_sort_key(v) for v in value if not isinstance(v, float | list)] + [
            _sort_key(v) for v in inexact_values
        ]
    return repr(round(value, 6) if isinstance(value, float) else value)


def _is_close(actual, expected) -> bool:
    if isinstance(expected, list | tuple) and isinstance(actual, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(
            (
                as_tuples(rows.toArrow())
                if isinstance(rows, DataFrame)
                else map(tuple, rows)
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)

    def get_column_types(table: pa.Table):
        return [
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} != {get_column_types(expected)}"
    assert_rows(as_tuples(actual), as_tuples(expected))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle in the physical plan. The plan must not have been executed yet."""

    def find_shuffles(node) -> list[set[str]]:
        children = node.children()
        shuffles = [
            names
            for i in range(children.size())
            for names in find_shuffles(children.apply(i))
        ]
        return (
            [set(node.schema().fieldNames()), *shuffles]
            if node.nodeName() == "Exchange"
            else shuffles
        )

    return find_shuffles(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def session_setting(spark, name: str, value: str):
    """Temporarily override a Spark config. On exit it is reset to its default, not to any previously set value."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def capture_results(monkeypatch, target, name: str) -> list:
    """Spy on the function ``name`` of a module or class and return a list that collects its return values."""
    results, original_func = [], getattr(target, name)

    def call_and_record(*args):
        results.append(original_func(*args))
        return results[-1]

    monkeypatch.setattr(target, name, call_and_record)
    return results


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(number: int, below: str = "", just_after: bool = False):
    """Inject a failure just before (or just after) the nth version commit to a path containing ``below``."""
    commit_counter = count(1)
    write_marker = versions.write_small_file

    def write_or_fail(spark, path, text):
        should_fail = below in path and next(commit_counter) == number
        if just_after or not should_fail:
            write_marker(spark, path, text)
        if should_fail:
            raise SimulatedJobFailure("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(versions, "write_small_file", write_or_fail)
        yield
