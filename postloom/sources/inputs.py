"""Read input tables from a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from postloom.operators.bounded import create_local_df
from postloom.sources.folders import Folder
from postloom.sources.formats import PARQUET, FileFormat
from postloom.sources.schemas import INPUT_SCHEMAS, STAR_SCHEMAS, require_schema

MAX_BYTES_PER_BATCH = 256 << 30

Star = Mapping[str, DataFrame]


class LazyStar(Star):
    """Star schema tables, each loaded on first access because listing a large table's files is slow."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def __iter__(self) -> Iterator[str]:
        return iter(STAR_SCHEMAS)

    def __len__(self) -> int:
        return len(STAR_SCHEMAS)


def table_path(data_dir: str, name: str, storage_format: FileFormat = PARQUET) -> str:
    return f"{data_dir}/{name}.{storage_format.name}"


def read_table(
    spark: SparkSession, data_dir: str, name: str, storage_format: FileFormat = PARQUET
) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return storage_format.read(
        spark, table_path(data_dir, name, storage_format), INPUT_SCHEMAS[name]
    )


def read_verified(
    spark: SparkSession, data_dir: str, name: str, storage_format: FileFormat = PARQUET
) -> DataFrame:
    """Like :func:`read_table`, but validate any embedded schema first, since missing fields would read as null."""
    if storage_format.states_schema:
        require_schema(
            storage_format.read(spark, table_path(data_dir, name, storage_format)),
            INPUT_SCHEMAS[name],
        )
    return read_table(spark, data_dir, name, storage_format)


def read_source_files(
    spark: SparkSession, data_dir: str, file_format: str, source: str | None = None
) -> DataFrame:
    """Read ``source_files`` (one row per file), filtered by format and optionally by source."""
    files = read_table(spark, data_dir, "source_files")
    return files.filter(files.file_format == file_format).filter(
        "true" if source is None else files.source == source
    )


def star_folder(name: str) -> str:
    """Return the directory name for a warehouse table such as ``tweets``."""
    return f"wh_{name}.parquet"


def list_star_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the warehouse tables in ``data_dir``. A warehouse loaded only from the export has no annotation tables."""
    folder = Folder(spark, data_dir)
    return [name for name in STAR_SCHEMAS if folder.has(star_folder(name))]


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Return the seven warehouse tables by short name. Missing tables read as empty, but ``tweets`` is required."""

    def open_table(name: str) -> DataFrame:
        should_read = name == "tweets" or Folder(spark, data_dir).has(star_folder(name))
        return (
            read_table(spark, data_dir, f"wh_{name}")
            if should_read
            else create_local_df(spark, STAR_SCHEMAS[name])
        )

    return LazyStar(open_table)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, processing new files and any backlog in size-limited micro-batches."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches only that file.
    is_file = Folder(spark, data_dir).has_file(f"{name}.parquet")
    return reader.parquet(table_path(data_dir, f"{{{name}}}" if is_file else name))
