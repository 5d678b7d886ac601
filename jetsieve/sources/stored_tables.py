"""Parquet tables updated incrementally, with a cost proportional to the batch rather than the table's history.

Each batch writes its rows as a *segment* in a new version, along with a manifest listing the active segments. The
batch becomes visible only when that version is committed, so writes are atomic even if the job is interrupted.
Readers use only the latest manifest.

Compaction limits the segment count by merging the most recent segments. An older segment is included only once the
merged rows reach half its size, so each row is rewritten a logarithmic number of times.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from jetsieve.core.bounded import broadcast_if_small, create_local_df
from jetsieve.core.filesystem import read_small_file, write_small_file
from jetsieve.core.grouping import latest_per_key, union_by_name
from jetsieve.sources.versions import VersionLog

_MANIFEST = "_manifest.json"
_BUCKET = "key_bucket"


class TableSegment(NamedTuple):
    """Metadata for the rows in one version directory. Multi-bucket segments have a subdirectory per non-empty bucket.

    ``key_range`` holds the min and max of the first key column, if that column is an integer or a string.
    """

    version: str
    n_rows: int
    n_buckets: int = 1
    empty_buckets: Sequence[int] = ()
    key_range: Sequence[int | str] | None = None


class _SegmentScanRange(NamedTuple):
    """The buckets of a segment to scan for a set of keys, with ``low`` and ``high`` bounds on the first key column."""

    segment: TableSegment
    low: object
    high: object
    buckets: list[int]


class Manifest(NamedTuple):
    """The active segments, oldest first, and the ID of the last streaming batch they contain."""

    segments: list[TableSegment]
    batch_id: int | None = None


@dataclass(frozen=True)
class _StoredTable:
    spark: SparkSession
    root: str
    schema: str
    _: KW_ONLY
    max_segments: int = 16

    @cached_property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @cached_property
    def _versions(self) -> VersionLog:
        return VersionLog(self.spark, self.root)

    @property
    def columns(self) -> list[str]:
        return self._struct.names

    def exists(self) -> bool:
        return self._versions.newest() is not None

    def manifest(self) -> Manifest:
        """Return the current manifest. Older versions that it does not reference can safely be expired."""
        latest_path = self._versions.newest()
        if latest_path is None:
            return Manifest([])
        payload = json.loads(read_small_file(self.spark, f"{latest_path}/{_MANIFEST}"))
        return Manifest(
            [TableSegment(**segment) for segment in payload["segments"]],
            payload["batch_id"],
        )

    def _scan_folders(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self._struct).parquet(
            *paths, recursiveFileLookup=True
        )

    def _scan(self, segments: Sequence[TableSegment]) -> DataFrame:
        return self._scan_folders(segment.version for segment in segments)

    def _write(self, df: DataFrame, version: str, n_buckets: int) -> TableSegment:
        df.write.parquet(f"{self.root}/{version}")
        return TableSegment(version, self._scan_folders([version]).count())

    def _commit(
        self, base_manifest: Manifest, df: DataFrame, n_buckets: int = 1
    ) -> Manifest:
        """Commit ``df`` as a new segment after those in ``base_manifest``."""
        with self._versions.add() as version_dir:
            new_segment = self._write(
                df.to(self._struct), version_dir.rpartition("/")[2], n_buckets
            )
            segments = [
                segment
                for segment in (*base_manifest.segments, new_segment)
                if segment.n_rows
            ]
            payload = {
                "segments": [segment._asdict() for segment in segments],
                "batch_id": base_manifest.batch_id,
            }
            write_small_file(
                self.spark, f"{version_dir}/{_MANIFEST}", json.dumps(payload)
            )
        return Manifest(segments, base_manifest.batch_id)

    def _is_stored(self, df: DataFrame, batch_id: int | None) -> bool:
        """Check whether the batch is already committed, since a restarted stream may replay its last batch."""
        if batch_id is None or batch_id != self.manifest().batch_id:
            return False
        # The batch must still be evaluated, or the stream's stateful operators would not commit their state.
        df.write.format("noop").mode("append").save()
        return True

    def _plan_merge(
        self, segments: list[TableSegment], merge_start: int | None = None
    ) -> tuple[list[TableSegment], list[TableSegment]]:
        """Split the segments into those to retain and those to compact.

        Compaction covers at least the segments from ``merge_start`` on, or the last two if there are too many.
        """
        merge_start = len(segments) if merge_start is None else merge_start
        if len(segments) > self.max_segments:
            merge_start = min(merge_start, self.max_segments - 1)
        while merge_start and segments[merge_start - 1].n_rows <= 2 * sum(
            segment.n_rows for segment in segments[merge_start:]
        ):
            merge_start -= 1
        return segments[:merge_start], segments[merge_start:]

    def read(self) -> DataFrame:
        return self._scan(self.manifest().segments)


class AppendOnlyTable(_StoredTable):
    """A table that supports inserts only."""

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        if self._is_stored(df, batch_id):
            return
        retained, to_merge = self._plan_merge(
            self._commit(Manifest(self.manifest().segments, batch_id), df).segments
        )
        if to_merge:
            self._commit(
                Manifest(retained, batch_id), self._scan(to_merge).hint("rebalance")
            )


class OverwriteTable(_StoredTable):
    """A summary table that is fully overwritten by each batch."""

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        if not self._is_stored(df, batch_id):
            self._commit(Manifest([], batch_id), df)


@dataclass(frozen=True)
class UpsertTable(_StoredTable):
    """A table with one row per non-null ``key``, taken from the latest segment that contains the key.

    Large segments are hash-partitioned by key into buckets of up to roughly ``bucket_rows`` rows. A key lookup
    therefore reads one bounded bucket from each of at most ``max_segments`` segments, regardless of table size.
    Segments whose key range excludes the key are pruned, so new, increasing IDs never scan old segments.
    """

    key: Sequence[str]
    bucket_rows: int = 100_000

    def _bucket(self, n_buckets: int) -> Column:
        typed_key_cols = (
            F.col(name).cast(self._struct[name].dataType) for name in self.key
        )
        return F.pmod(F.xxhash64(*typed_key_cols), F.lit(n_buckets))

    def _write(self, df: DataFrame, version: str, n_buckets: int) -> TableSegment:
        """Write a segment with files sorted by key, so that lookups can skip data using Parquet statistics.

        Metrics are observed during the write, after the last shuffle, where a retried task is counted only once.
        """
        path = f"{self.root}/{version}"
        observation = Observation()
        metrics = F.count("*").alias("n_rows"), self._extent(n_buckets).alias("extent")
        if n_buckets == 1:
            df.observe(observation, *metrics).sortWithinPartitions(
                *self.key
            ).write.parquet(path)
        else:
            bucketed_df = (
                df.withColumn(_BUCKET, self._bucket(n_buckets))
                .repartition(_BUCKET)
                .observe(observation, *metrics)
            )
            bucketed_df.sortWithinPartitions(_BUCKET, *self.key).write.partitionBy(
                _BUCKET
            ).parquet(path)
        n_rows, (min_key, max_key, non_empty_buckets) = (
            observation.get["n_rows"],
            observation.get["extent"],
        )
        has_range = isinstance(
            self._struct[self.key[0]].dataType, IntegralType | StringType
        )
        empty_buckets = sorted(set(range(n_buckets)).difference(non_empty_buckets))
        return TableSegment(
            version,
            n_rows,
            n_buckets,
            empty_buckets,
            (min_key, max_key) if has_range else None,
        )

    def _extent(
        self, n_buckets: int, key_range: Sequence[int | str] | None = None
    ) -> Column:
        """Aggregate the first key column's min and max and the set of buckets, within ``key_range`` if given."""
        first_key_col = F.col(self.key[0])
        in_range = first_key_col.between(*key_range) if key_range else F.lit(True)
        value = F.when(in_range, first_key_col)
        bucket = F.when(in_range, self._bucket(n_buckets))
        return F.struct(F.min(value), F.max(value), F.collect_set(bucket))

    def _reaches(
        self, keys_df: DataFrame, segments: Sequence[TableSegment]
    ) -> list[_SegmentScanRange]:
        extents = keys_df.agg(
            *(
                self._extent(segment.n_buckets, segment.key_range)
                for segment in segments
            )
        ).first()
        return [
            _SegmentScanRange(segment, *extent)
            for segment, extent in zip(segments, extents)
        ]

    def _scan_reach(self, scan_range: _SegmentScanRange) -> DataFrame:
        segment, min_key, max_key, buckets = scan_range
        bucket_dirs = [
            f"{segment.version}/{_BUCKET}={n}"
            for n in set(buckets).difference(segment.empty_buckets)
        ]
        df = self._scan_folders(
            [segment.version] if len(buckets) == segment.n_buckets else bucket_dirs
        )
        return df.where(F.col(self.key[0]).between(min_key, max_key))

    def _newest(
        self, segment_dfs: Iterable[DataFrame], keys_df: DataFrame | None = None
    ) -> DataFrame:
        combined_df = union_by_name(
            df.withColumn("_segment", F.lit(index))
            for index, df in enumerate(segment_dfs)
        )
        if keys_df is not None:
            combined_df = combined_df.join(keys_df, list(self.key), "left_semi")
        return latest_per_key(combined_df, self.key, ["_segment"]).drop("_segment")

    def read(self) -> DataFrame:
        """Return the latest row for each key. Excluding the oldest segment from the aggregation requires a second
        scan of the others, so this is done only when that segment holds most of the rows.
        """
        segments = self.manifest().segments
        if len(segments) <= 1:
            return self._scan(segments)
        if segments[0].n_rows <= sum(segment.n_rows for segment in segments[1:]):
            return self._newest(self._scan([segment]) for segment in segments).select(
                *self.columns
            )
        unchanged_df = self._scan(segments[:1]).join(
            self._scan(segments[1:]), list(self.key), "left_anti"
        )
        changed_df = self._newest(self._scan([segment]) for segment in segments[1:])
        return changed_df.unionByName(unchanged_df).select(*self.columns)

    def with_stored(
        self, batch_df: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Add a ``stored`` struct with the matching row's ``columns`` (default: all non-key), or null for a new key.

        The scan is pruned to the buckets and key range of the batch. If many buckets match, their key columns are
        read first, and the remaining columns only for the keys that exist. Stored rows are not shuffled as long as
        the batch's keys can be broadcast. ``batch_df`` is evaluated several times, so it should be cached or
        materialized.
        """
        segments = self.manifest().segments
        key_cols = list(self.key)
        columns = columns or [name for name in self.columns if name not in key_cols]
        if not segments:
            return batch_df.withColumn(
                "stored",
                F.lit(None).cast(StructType([self._struct[name] for name in columns])),
            )
        keys_df, scan_ranges = broadcast_if_small(
            batch_df.select(*key_cols)
        ), self._reaches(batch_df, segments)
        if (
            sum(len(scan_range.buckets) for scan_range in scan_ranges)
            > self.max_segments
        ):
            candidate_keys_df = union_by_name(
                self._scan_reach(scan_range).select(*key_cols)
                for scan_range in scan_ranges
            )
            scan_ranges = self._reaches(
                candidate_keys_df.join(keys_df, key_cols, "left_semi"), segments
            )
        stored_df = self._newest(
            (
                self._scan_reach(scan_range).select(*key_cols, *columns)
                for scan_range in scan_ranges
            ),
            keys_df,
        )
        return batch_df.join(
            stored_df.select(*key_cols, F.struct(*columns).alias("stored")),
            key_cols,
            "left",
        )

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing stored rows with the same key. Keys in ``df`` must be unique."""
        segments = self._commit(self.manifest(), df).segments
        oversized_indices = (
            i
            for i, segment in enumerate(segments)
            if segment.n_rows > segment.n_buckets * self.bucket_rows
        )
        retained, to_merge = self._plan_merge(segments, next(oversized_indices, None))
        if to_merge:
            # With power-of-two bucket counts, each bucket of a finer segment maps to one bucket of a coarser segment.
            n_buckets = (
                1
                << (
                    (sum(segment.n_rows for segment in to_merge) - 1)
                    // self.bucket_rows
                ).bit_length()
            )
            self._commit(
                Manifest(retained),
                self._newest(self._scan([segment]) for segment in to_merge),
                n_buckets,
            )
