"""Manage typed, key-sorted tables in a Spark catalog database."""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postloom.functions.names import literal, quoted
from postloom.operators.actions import run_concurrently, observe
from postloom.operators.joins import subtract_rows
from postloom.operators.lineage import materialize
from postloom.sources.folders import Folder, isolated_staging_options
from postloom.sources.formats import PARQUET, FileFormat
from postloom.sources.schemas import require_schema


@dataclass
class TableSpec:
    """A table definition. The key and sort order default to the first column; the key need not be unique."""

    name: str
    schema: StructType
    key: str | None = None
    order_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    folder: str | None = None

    def __post_init__(self) -> None:
        self.folder = self.folder or self.name
        self.key = self.key or self.schema.names[0]
        self.order_by = self.order_by or (self.key,)
        missing_columns = {self.key, *self.order_by, *self.partition_by} - set(
            self.schema.names
        )
        if missing_columns:
            raise ValueError(
                f"Table {self.name} does not declare {', '.join(sorted(missing_columns))}"
            )


@dataclass(frozen=True)
class InsertResult:
    """The incoming rows (``offered``), the subset that was ``inserted``, and the inserted row ``count``."""

    offered: DataFrame
    inserted: DataFrame
    count: int


class Database:
    """A database and its tables, created if they do not exist.

    Tables are stored in folders under ``location``, so a session with an empty catalog recovers earlier loads.
    If ``name`` is omitted, it is derived from the location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        specs: Iterable[TableSpec] = (),
        name: str | None = None,
        storage: FileFormat = PARQUET,
    ):
        self.spark = spark
        self.storage = storage
        self.location = location
        self.name = (
            name or f"postloom_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        self.specs = {spec.name: spec for spec in specs}
        folder = Folder(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION :path",
            {"path": folder.uri},
        )
        catalog_uri = Folder(
            spark, spark.catalog.getDatabase(self.name).locationUri
        ).uri
        if unquote(catalog_uri) != unquote(folder.uri):
            raise ValueError(
                f"Database {self.name} already exists in {catalog_uri}, not in {folder.uri}"
            )
        for spec in self.specs.values():
            self._create_table(spec)

    def _identifier(self, table: str) -> str:
        return quoted(self.name, table)

    def _folder(self, table: str) -> Folder:
        return Folder(self.spark, f"{self.location}/{self.specs[table].folder}")

    def _create_table(self, spec: TableSpec) -> None:
        folder = self._folder(spec.name)
        folder.create()
        partition_columns = ", ".join(map(quoted, spec.partition_by))
        options = ", ".join(
            f"{literal(name)} = {literal(value)}"
            for name, value in self.storage.options.items()
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._identifier(spec.name)} ({spec.schema.toDDL()})
                USING {quoted(self.storage.name)} {options and f"OPTIONS ({options})"}
                {f"PARTITIONED BY ({partition_columns})" if partition_columns else ""}
                LOCATION :path TBLPROPERTIES ('key' = :key, 'order_by' = :order_by)""",
            {"path": folder.uri, "key": spec.key, "order_by": ",".join(spec.order_by)},
        )
        if partition_columns and not self.is_empty(spec.name):
            self.spark.catalog.recoverPartitions(self._identifier(spec.name))

    @contextmanager
    def current(self) -> Iterator[None]:
        """Set this as the session's current database for the duration of a ``with`` block."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.name)
        try:
            yield
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def table(self, name: str) -> DataFrame:
        """Read a table with its columns in schema order."""
        spec = self.specs[name]
        # Partition paths do not distinguish empty strings from nulls; partition columns are never null.
        df = self.spark.table(self._identifier(name)).fillna(
            "", list(spec.partition_by)
        )
        return df.select(*spec.schema.names)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self.specs}

    def is_empty(self, name: str) -> bool:
        """Check whether the table has never been written to by listing its folder, without running a Spark job."""
        return not any(self._folder(name).names())

    def around(self, name: str, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key is null or within the key range of ``df``.

        Files are sorted by key and post IDs increase over time, so for recent posts this skips nearly all of a
        large table.
        """
        key = F.col(self.specs[name].key)
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        return self.table(name).filter(
            key.between(F.lit(min_key), F.lit(max_key)) | key.isNull()
        )

    def unseen(self, name: str, df: DataFrame) -> DataFrame:
        """Return the rows that are not yet in the table, comparing only the columns in ``df``."""
        return df if self.is_empty(name) else subtract_rows(df, self.around(name, df))

    def _write(
        self,
        insert_mode: str,
        spec: TableSpec,
        df: DataFrame,
        partition: Mapping[str, str],
    ) -> None:
        require_schema(df, spec.schema)
        data_cols = [
            name for name in spec.schema.names if name not in spec.partition_by
        ]
        sorted_df = df.select(*data_cols, *spec.partition_by).sortWithinPartitions(
            *spec.partition_by, *spec.order_by
        )
        options = ", ".join(
            f"'{option}' = '{value}'"
            for option, value in isolated_staging_options().items()
        )
        partition_spec = ", ".join(
            f"{quoted(column)} = :{column}" for column in partition
        )
        self.spark.sql(
            f"""INSERT {insert_mode} {self._identifier(spec.name)} WITH ({options}) {partition_spec and f"PARTITION ({partition_spec})"}
                SELECT * FROM {{rows}}""",
            {column: value or None for column, value in partition.items()},
            rows=sorted_df.drop(*partition),
        )

    def insert(self, name: str, df: DataFrame) -> int:
        """Append ``df`` as key-sorted files, selecting the table's columns by name, and return the row count."""
        observed_df, observation = observe(df)
        self._write("INTO", self.specs[name], observed_df, partition={})
        return observation.get["rows"]

    def absorb(self, tables: Mapping[str, DataFrame]) -> dict[str, InsertResult]:
        """Insert only the rows that each table does not already contain, making reruns idempotent.

        Each input DataFrame is computed once; the returned DataFrames read from stored files.
        """

        def insert_new_rows(name: str) -> InsertResult:
            if self.is_empty(name):
                count = self.insert(name, tables[name])
                return InsertResult(self.table(name), self.table(name), count)
            incoming_df = materialize(
                tables[name].select(*self.specs[name].schema.names)
            )
            new_df = materialize(self.unseen(name, incoming_df))
            return InsertResult(incoming_df, new_df, self.insert(name, new_df))

        return run_concurrently(self.spark, insert_new_rows, tables)

    def replace_partition(
        self, name: str, partition: Mapping[str, str], df: DataFrame
    ) -> None:
        """Overwrite one partition with ``df``, even if ``df`` is empty. Other partitions are untouched."""
        spec = self.specs[name]
        if set(partition) != set(spec.partition_by):
            raise ValueError(
                f"Name one partition of {name} by {', '.join(spec.partition_by)}"
            )
        self._write("OVERWRITE", spec, df, partition)
