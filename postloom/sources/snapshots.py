"""Versioned tables that can be overwritten or updated during concurrent reads.

Overwriting files in place is unsafe: a job cannot read the directory it overwrites, and a failure loses both
the old and new data. Each overwrite therefore goes to a new version directory, which becomes visible only once
its commit marker is written. Older versions are retained for active readers. Concurrent writers are not supported.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postloom.operators.actions import observe
from postloom.operators.bounded import create_local_df
from postloom.operators.lineage import materialize_with_metrics
from postloom.operators.ranking import max_row_per_key
from postloom.sources.folders import Folder, isolated_staging_options

KEEP_VERSIONS = "spark.postloom.keepVersions"
MAX_OVERLAY_SHARE = 0.1

_COMMIT_MARKER = "_PUBLISHED"
_VERSION = re.compile(r"v\d{8}")


@dataclass
class SnapshotTable:
    """A table stored as numbered version directories. Readers see the latest committed version.

    If set, ``spark.postloom.keepVersions`` limits how many versions published by this instance are retained,
    which bounds storage for long-running streams. Versions from other runs are never deleted.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    _own_versions: list[str] = field(default_factory=list, init=False, repr=False)

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _versions(self) -> list[str]:
        return sorted(name for name in self._folder.names() if _VERSION.fullmatch(name))

    def _current(self) -> str | None:
        return next(
            (
                name
                for name in reversed(self._versions())
                if self._folder.has(f"{name}/{_COMMIT_MARKER}")
            ),
            None,
        )

    def _write(
        self, rows: DataFrame, version: str, metrics: Mapping[str, Column]
    ) -> dict[str, Any]:
        observed_df, observation = observe(rows, **metrics)
        writer = (
            observed_df.select(*self.schema.names)
            .write.format(self.format)
            .options(**self.options, **isolated_staging_options())
        )
        writer.partitionBy(*self.partition_by).mode("append").save(
            f"{self.path}/{version}"
        )
        return observation.get

    def _next_version(self) -> str:
        return (
            f"v{max((int(name[1:]) for name in self._versions()), default=0) + 1:08d}"
        )

    def _publish(self, version: str) -> None:
        self._folder.write_new(
            f"{version}/{_COMMIT_MARKER}", str(self._folder.size(version)).encode()
        )
        self._own_versions.append(version)
        max_versions = self.spark.conf.get(KEEP_VERSIONS, None)
        while max_versions and len(self._own_versions) > max(int(max_versions), 1):
            self._folder.remove(self._own_versions.pop(0))

    def exists(self) -> bool:
        return self._current() is not None

    def size(self) -> int:
        """Return the size of the current version in bytes, or 0 if there is none."""
        version = self._current()
        return self._folder.size(version) if version else 0

    def read(self) -> DataFrame:
        version = self._current()
        if version is None:
            return create_local_df(self.spark, self.schema)
        rows = self.spark.read.load(
            f"{self.path}/{version}", self.format, self.schema, **self.options
        )
        # Empty partition values read back as null. Partition columns are never null, so restore the empty string.
        return rows.fillna("", list(self.partition_by))

    def replace(self, rows: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Overwrite the table with ``rows``, which may derive from :meth:`read`, and return the observed metrics."""
        version = self._next_version()
        metric_values = self._write(rows, version, metrics)
        self._publish(version)
        return metric_values

    def adopt(self, staging_dir: str) -> None:
        """Move ``staging_dir``, written by this run, into the table and publish it as a new version."""
        version = self._next_version()
        self._folder.take(staging_dir, version)
        self._publish(version)

    def append(self, rows: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Append ``rows`` to the current version and return the observed metrics."""
        version = self._current()
        return (
            self.replace(rows, **metrics)
            if version is None
            else self._write(rows, version, metrics)
        )

    def growth(self) -> float:
        """Return the ratio of the current version's size to its size when published."""
        version = self._current()
        published_bytes = int(self._folder.read(f"{version}/{_COMMIT_MARKER}") or 0)
        return self._folder.size(version) / max(published_bytes, 1)


def publish_snapshot(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Publish ``rows`` as a new version of the table at ``path``. Return the stored rows and observed metrics."""
    table = SnapshotTable(rows.sparkSession, path, rows.schema, partition_by)
    metric_values = table.replace(rows, **metrics)
    return table.read(), metric_values


@dataclass
class UpsertTable:
    """A merge-on-read table that exposes the latest row per key, ordered by ``newest_by``.

    Upserts only append, so their cost scales with batch size, and late or replayed batches are safe.
    Superseded rows are filtered out on read and removed by compaction whenever the table doubles in size.
    """

    storage: SnapshotTable
    keys: Sequence[str]
    newest_by: Sequence[str]

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in ``keys_df``."""
        stored_df = self.storage.read()
        filtered_df = (
            stored_df
            if keys_df is None
            else stored_df.join(keys_df, keys_df.columns, "left_semi").select(
                *stored_df.columns
            )
        )
        return max_row_per_key(filtered_df, self.keys, self.newest_by)

    def upsert(self, rows: DataFrame) -> int:
        appended_count = self.storage.append(rows)["rows"]
        if appended_count and self.storage.growth() >= 2:
            self.storage.replace(self.read())
        return appended_count


class MergeTable:
    """A table with one row per non-null ``key``, stored as a base snapshot plus a small overlay of changed rows.

    A merge atomically replaces only the overlay, which is compacted into the base once it exceeds
    ``MAX_OVERLAY_SHARE`` of the base size. ``settled`` holds column overrides for rows not in the latest merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        settled: Mapping[str, str],
    ):
        self.base = SnapshotTable(spark, path, schema)
        self.overlay = SnapshotTable(spark, f"{path}/overlay", schema)
        self._key = key
        self._settled = {name: F.lit(value) for name, value in settled.items()}

    def _covered(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.join(
            updates_df.select(self._key), self._key, "left_anti"
        )
        return updates_df.unionByName(unchanged_df.withColumns(self._settled))

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table from ``rows`` (one per key) if it does not exist yet."""
        if not self.base.exists() and not self.overlay.exists():
            self.base.replace(rows.withColumns(self._settled))

    def read(self) -> DataFrame:
        return self._covered(self.base.read(), self.overlay.read())

    def merge(self, updates_df: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Upsert ``updates_df`` (one row per key) and return the observed metrics."""
        updates_df, metric_values = materialize_with_metrics(updates_df, **metrics)
        updates_df = updates_df.select(*self.base.schema.names)
        if self.overlay.size() > MAX_OVERLAY_SHARE * self.base.size():
            # A failure between these two writes is safe: the new base already contains the old overlay's rows.
            self.base.replace(self.read())
            self.overlay.replace(updates_df)
        else:
            self.overlay.replace(self._covered(self.overlay.read(), updates_df))
        return metric_values
