"""Track processed raw files so that each incremental load cleans only newly landed data."""

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from postloom.operators.bounded import collect_bounded, create_local_df
from postloom.sources.folders import Folder
from postloom.sources.inputs import table_path
from postloom.sources.schemas import INPUT_SCHEMAS, LONG, fields, record, require_schema
from postloom.sources.snapshots import SnapshotTable

MAX_NEW_FILES = 2_000_000

_FILE_SCHEMA = record(fields("path"), fields("length modified", LONG))


@contextmanager
def unloaded_rows(
    spark: SparkSession, data_dir: str, name: str, root: str, *settings: object
) -> Iterator[DataFrame]:
    """Yield the rows of raw files not yet loaded into ``root`` with the same ``settings``.

    Files are marked as loaded when the ``with`` block exits without an error. A rewritten file is treated as new.
    """
    settings_hash = hashlib.sha256(repr(settings).encode()).hexdigest()[:16]
    loaded_files = SnapshotTable(
        spark, f"{root}/loaded_files/{name}-{settings_hash}", _FILE_SCHEMA
    )
    all_files = spark.read.load(
        table_path(data_dir, name), "binaryFile", recursiveFileLookup=True
    ).selectExpr("path", "length", "unix_millis(modificationTime) AS modified")
    new_files = collect_bounded(
        all_files.join(loaded_files.read(), _FILE_SCHEMA.names, "left_anti"),
        MAX_NEW_FILES,
        "new raw files",
    )
    if paths := new_files["path"].to_pylist():
        # Set basePath to the table directory to preserve partition columns when reading individual files.
        read_options = (
            {}
            if Folder(spark, data_dir).has_file(f"{name}.parquet")
            else {"basePath": table_path(data_dir, name)}
        )
        require_schema(
            spark.read.options(**read_options).parquet(*paths), INPUT_SCHEMAS[name]
        )
        yield spark.read.options(**read_options).schema(INPUT_SCHEMAS[name]).parquet(
            *paths
        )
        loaded_files.append(spark.createDataFrame(new_files, _FILE_SCHEMA).coalesce(1))
    else:
        yield create_local_df(spark, INPUT_SCHEMAS[name])
