"""Shared infrastructure for streaming jobs: output directory, checkpoints, triggers and state store settings."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from postloom.sources.schemas import LONG, record
from postloom.sources.snapshots import SnapshotTable, UpsertTable

# State without a watermark outgrows the heap. RocksDB keeps it on disk, and each batch uploads only its changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each store (one per operator and partition) would preallocate 4 MB of disk for a log of a few hundred bytes.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. Queries retain the configs they start with."""
    unset_configs = [
        name for name in STATE_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in unset_configs:
        spark.conf.set(name, STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_configs:
            spark.conf.unset(name)


class StreamJob(ABC):
    """One or more streaming queries that keep tables in ``path`` up to date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _state_settings(self.spark):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.path}/checkpoints/{name}"
                )
                for name, writer in self.writers(*streams).items()
            ]

    def catch_up(self, *streams: DataFrame) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet sink. Spark's file sink commit log provides exactly-once semantics."""

    spark: SparkSession
    path: str
    schema: StructType

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return (
            df.select(*self.schema.names)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


class AggregateTable:
    """A sink for a streaming aggregation. Each micro-batch upserts only the groups that changed."""

    def __init__(
        self, spark: SparkSession, path: str, keys: StructType, values: StructType
    ):
        storage = SnapshotTable(spark, path, record(keys, values, batch_id=LONG))
        self._table = UpsertTable(storage, keys.names, ["batch_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        )

    def writer(self, aggregated_df: DataFrame) -> DataStreamWriter:
        return aggregated_df.writeStream.outputMode("update").foreachBatch(self.store)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        return self._table.read(keys_df).drop("batch_id")

    def written_in(self, batch_id: int) -> DataFrame:
        return (
            self._table.storage.read()
            .filter(F.col("batch_id") == batch_id)
            .drop("batch_id")
        )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], state_ttl: str | None = None
) -> DataFrame:
    """Keep the first row per key. Keys stay in state indefinitely, or for ``state_ttl`` (e.g. ``"30 days"``).

    Streaming ``dropDuplicates`` does no map-side aggregation, so all duplicates of a hot key would be shuffled
    to one task. To limit skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {**{key: batch[key] for key in keys}, "_at": np.arange(len(batch))}
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(first_indices["_at_min"].to_numpy())

    locally_deduped_df = stream.mapInArrow(deduplicate_batches, stream.schema)
    if state_ttl is None:
        return locally_deduped_df.dropDuplicates(list(keys))
    # The watermark uses processing time, so it expires keys without ever dropping a row as late.
    watermarked_df = locally_deduped_df.withColumn(
        "_arrived", F.current_timestamp()
    ).withWatermark("_arrived", state_ttl)
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("_arrived")
