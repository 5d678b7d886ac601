"""Versioned output directories.

Each job run writes to a new numbered directory under its output location and adds a commit marker once all
its tables are complete. Readers use the latest committed version. As a result, partial output is never
visible, a rerun supersedes it without duplicating rows, related tables are updated atomically, and nothing
is ever deleted. Each location supports only one writer at a time.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from jetsieve.core.filesystem import exists, list_names, write_small_file
from jetsieve.core.scratch import save_table, new_scratch_path

_log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME = re.compile(r"v(\d+)")


class VersionLog:
    """Tracks the versions under ``root``. The directory is listed once and later versions are found by probing the
    next numbers, so a stream or training run that commits frequently does not slow down as versions accumulate.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        matches = map(_VERSION_NAME.fullmatch, list_names(spark, root))
        self._listed = sorted(
            (int(match[1]) for match in matches if match), reverse=True
        )
        self._highest_listed = self._highest_seen = max(self._listed, default=0)

    def _folder(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def _highest_number(self) -> int:
        version = self._highest_seen
        while exists(self.spark, self._folder(version + 1)):
            version += 1
        self._highest_seen = version
        return version

    def committed(self) -> Iterator[str]:
        """Return the paths of the committed versions, newest first."""
        paths = map(
            self._folder,
            chain(
                range(self._highest_number(), self._highest_listed, -1), self._listed
            ),
        )
        return (path for path in paths if exists(self.spark, f"{path}/{COMMIT_MARKER}"))

    def newest(self) -> str | None:
        return next(self.committed(), None)

    @contextmanager
    def add(self) -> Iterator[str]:
        """Yield a new version directory and commit it if the block succeeds."""
        version_dir = self._folder(self._highest_number() + 1)
        yield version_dir
        write_small_file(self.spark, f"{version_dir}/{COMMIT_MARKER}", "")
        _log.info("committed %s", version_dir)


def committed_versions(spark: SparkSession, root: str) -> Iterator[str]:
    """Return the paths of the committed versions under ``root``, newest first."""
    return VersionLog(spark, root).committed()


def has_version(spark: SparkSession, root: str) -> bool:
    return any(committed_versions(spark, root))


def latest_version(spark: SparkSession, root: str) -> str:
    """Return the path of the latest committed version under ``root``."""
    for path in committed_versions(spark, root):
        return path
    raise FileNotFoundError(f"no committed version in {root}")


def new_version(spark: SparkSession, root: str | None) -> AbstractContextManager[str]:
    """Yield a new version directory under ``root`` (scratch space if None) and commit it if the block succeeds."""
    return VersionLog(spark, root or new_scratch_path(spark, "output")).add()


def publish_table(rows: DataFrame, root: str | None, name: str) -> DataFrame:
    """Commit a new version containing a single Parquet table, and return that table."""
    with new_version(rows.sparkSession, root) as version_dir:
        return save_table(rows, f"{version_dir}/{name}")


def read_published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the latest committed version under ``root``."""
    return spark.read.parquet(f"{latest_version(spark, root)}/{name}")
