"""Skew-resistant equi-joins based on key salting.

Each hot key is split into a grid of tiles that are joined independently. A left row is salted into one grid row and
replicated across all grid columns, and vice versa for a right row, so each pair meets in exactly one tile. The salt is
a hash of the row, which keeps it deterministic across task retries but means identical rows are not spread out.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from jetsieve.core.bounded import cached, localize, localize_if_small
from jetsieve.core.scratch import materialize
from jetsieve.functions.columns import sum_or_zero

TILE_SIDE = 256
MATCHES_PER_TASK = 8_000_000
MAX_TASKS = 200_000
MAX_HOT_KEYS = 50_000
MAX_LOOKUP_ROWS = 100_000

_GRID_COLUMNS = ["_row", "_column"]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _assign_tiles(
    df: DataFrame, key: str, salt_col: str, replica_col: str, n_partitions: int = 0
) -> DataFrame:
    """Replace each row's grid dimensions (null for unsalted keys) with tile coordinates, and repartition by tile."""
    row_hash = F.xxhash64(*(name for name in df.columns if name not in _GRID_COLUMNS))
    # Hash even with a single salt bucket: a constant-folded column would cause an extra shuffle.
    salt = F.pmod(row_hash, F.coalesce(salt_col, F.lit(1)))
    replicas = F.explode(F.sequence(F.lit(0), F.coalesce(replica_col, F.lit(1)) - 1))
    n_partitions = max(n_partitions, _get_shuffle_partitions(df))
    return (
        df.withColumn(salt_col, salt)
        .withColumn(replica_col, replicas)
        .repartition(n_partitions, key, *_GRID_COLUMNS)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    counts: DataFrame | None = None,
    is_grouped: bool = False,
) -> DataFrame:
    """Shuffle-join ``facts`` to a ``lookup`` with one row per key, salting only the hot keys (including null).

    A key is hot only if it exceeds a fixed share of the rows, which bounds the number of hot keys.

    Pass precomputed ``counts`` (key and row count) to avoid an extra scan of ``facts``; keys too rare to be hot may be
    omitted. Set ``is_grouped`` if the last operation on ``lookup`` is an aggregation by the join key. The join then
    reuses that partitioning and avoids a second shuffle, unless a key needs salting.
    """
    counts = facts.groupBy(key).count() if counts is None else counts
    candidates = counts.toDF("_hot_key", "count").where(F.col("count") > TILE_SIDE**2)
    with cached(candidates):
        hot_keys = candidates.where(
            F.col("count")
            > candidates.agg(sum_or_zero("count")).first()[0] / MAX_HOT_KEYS
        )
        n_salts = F.least(F.ceil(F.col("count") / TILE_SIDE**2), F.lit(MAX_TASKS))
        grids = localize(
            hot_keys.select(
                "_hot_key",
                n_salts.alias("_row"),
                F.lit(1).cast("bigint").alias("_column"),
            )
        )
    if is_grouped and grids.isEmpty():
        return facts.repartition(_get_shuffle_partitions(facts), key).join(
            lookup.hint("merge"), key, how
        )

    def with_grid(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(grids), F.equal_null(key, "_hot_key"), "left").drop(
            "_hot_key"
        )

    left = _assign_tiles(with_grid(facts), key, "_row", "_column")
    right = _assign_tiles(with_grid(lookup), key, "_column", "_row")
    return left.join(right.hint("merge"), [key, *_GRID_COLUMNS], how).drop(
        *_GRID_COLUMNS
    )


class LookupTable:
    """A reusable table with one row per ``key``, computed once. Joins are broadcast if it is small, else salted."""

    def __init__(self, table: DataFrame, key: str, max_rows: int | None = None):
        with cached(table):
            local_df = localize_if_small(
                table, MAX_LOOKUP_ROWS if max_rows is None else max_rows
            )
            self.table = materialize(table, "lookup") if local_df is None else local_df
        self.key = key
        self.is_small = local_df is not None

    def join(self, facts: DataFrame, how: str = "left") -> DataFrame:
        if self.is_small:
            return facts.join(F.broadcast(self.table), self.key, how)
        return salted_join(facts, self.table, self.key, how)


def _join_output_rows() -> Column:
    return F.col("left_rows").cast("double") * F.col("right_rows")


class Tiling(NamedTuple):
    """A salting plan for a many-to-many join that limits each tile to roughly ``TILE_SIDE`` right rows.

    ``heavy`` holds the ``left_rows`` and ``right_rows`` counts of the hot keys, which need more than one tile.
    """

    heavy: LookupTable

    @classmethod
    def measure(cls, left: DataFrame, right: DataFrame, key: str) -> "Tiling":
        tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
            right.select(key, F.lit(False))
        )
        counts = tagged_keys.groupBy(key).agg(
            F.count_if("is_left").alias("left_rows"),
            F.count_if(~F.col("is_left")).alias("right_rows"),
        )
        return cls(
            LookupTable(
                counts.where(
                    (_join_output_rows() > TILE_SIDE**2)
                    | (F.col("right_rows") > TILE_SIDE)
                ),
                key,
            )
        )

    def keys_above(self, max_output_rows: int) -> DataFrame:
        """Return the hot keys whose join output exceeds ``max_output_rows``, with their ``right_rows``."""
        return self.heavy.table.where(_join_output_rows() > max_output_rows).select(
            self.heavy.key, "right_rows"
        )

    def up_to(self, max_output_rows: int) -> "Tiling":
        """Return the tiling for the same inputs after the keys from ``keys_above`` have been filtered out."""
        return Tiling(
            LookupTable(
                self.heavy.table.where(_join_output_rows() <= max_output_rows),
                self.heavy.key,
            )
        )

    def cut(
        self, left: DataFrame, right: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt and co-partition the inputs that were passed to ``measure``, and return them with the join keys."""
        key = self.heavy.key
        has_matches = ~_join_output_rows().eqNullSafe(0)
        grid_dims = {
            "_row": F.ceil(
                F.col("left_rows")
                * F.least("right_rows", F.lit(TILE_SIDE))
                / TILE_SIDE**2
            ),
            "_column": F.ceil(F.col("right_rows") / TILE_SIDE),
        }
        # AQE sizes partitions by input size, but this join's output can be far larger than its input.
        n_partitions = int(
            min(
                self.heavy.table.agg(sum_or_zero(_join_output_rows())).first()[0]
                // MATCHES_PER_TASK,
                MAX_TASKS,
            )
        )

        def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
            with_grid = (
                self.heavy.join(df)
                .where(has_matches)
                .withColumns(grid_dims)
                .drop("left_rows", "right_rows")
            )
            return _assign_tiles(
                with_grid, key, salt_col, replica_col, n_partitions
            ).hint("merge")

        return (
            add_salt(left, "_row", "_column"),
            add_salt(right, "_column", "_row"),
            [key, *_GRID_COLUMNS],
        )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a skew-resistant many-to-many inner join. Both inputs are scanned twice."""
    left, right, join_keys = Tiling.measure(left, right, key).cut(left, right)
    return left.join(right, join_keys).drop(*_GRID_COLUMNS)


def cogroup_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    weight: Column,
    max_left_weight: int,
    max_right_weight: int,
) -> PandasCogroupedOps:
    """Cogroup rows with matching keys into tiles, keeping each side's total ``weight`` roughly within its limit.

    Intended for UDFs that find a tile's few relevant pairs without generating them all. Both inputs are scanned twice.
    """
    weights = (
        left.select(key, weight, F.lit(0))
        .union(right.select(key, F.lit(0), weight))
        .toDF(key, *_GRID_COLUMNS)
    )
    grid_dims = (
        F.ceil(F.sum(name) / limit).alias(name)
        for name, limit in zip(_GRID_COLUMNS, (max_left_weight, max_right_weight))
    )
    grids = LookupTable(
        weights.groupBy(key).agg(*grid_dims).where(F.least(*_GRID_COLUMNS) > 0), key
    )
    left = _assign_tiles(grids.join(left, "inner"), key, "_row", "_column")
    right = _assign_tiles(grids.join(right, "inner"), key, "_column", "_row")
    return left.groupBy(key, *_GRID_COLUMNS).cogroup(right.groupBy(key, *_GRID_COLUMNS))
