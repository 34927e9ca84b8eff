"""Storage formats."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postloom.sources.folders import isolated_staging_options


@dataclass(frozen=True)
class FileFormat:
    """A Spark file source that supports the table's data types, such as ``parquet``, ``orc`` or ``json``."""

    name: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def states_schema(self) -> bool:
        """Whether files embed their full schema. Text formats omit fields that are always null."""
        return self.name in ("parquet", "orc", "avro")

    def read(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> DataFrame:
        return spark.read.load(path, self.name, schema, **self.options)

    def append(self, rows: DataFrame, path: str) -> None:
        rows.write.save(
            path, self.name, "append", **self.options, **isolated_staging_options()
        )

    @contextmanager
    def parsed_once(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Persist ``rows`` for the duration of a ``with`` block if this format is expensive to rescan.

        Columnar formats support column pruning and need no caching. Other formats parse whole records on every
        scan, so the parsed rows are persisted to executor disk. Lost partitions are recomputed.
        """
        if self.name in ("parquet", "orc"):
            yield rows
            return
        rows.persist(StorageLevel.DISK_ONLY)
        try:
            # Materialize the cache first, or concurrent scans would each parse the uncached partitions.
            rows.count()
            yield rows
        finally:
            rows.unpersist()


PARQUET = FileFormat()
