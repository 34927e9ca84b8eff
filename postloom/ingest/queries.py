"""Jobs that ingest, export and profile the source records and raw documents in a data directory."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.cleaning import api, dataset
from postloom.ingest import discovery, profiling
from postloom.ingest.csv_destination import CsvDestination
from postloom.ingest.csv_discovery import CsvConnection
from postloom.ingest.csv_files import CsvFiles
from postloom.ingest.files import (
    ApiPageFormat,
    ExportFileFormat,
    land_records,
    split_into_lines,
)
from postloom.ingest.landing import (
    POST_STREAM_SCHEMA,
    CsvFormat,
    JsonFormat,
    RecordFormat,
    wrap_in_envelopes,
    raw_store,
)
from postloom.ingest.raw_table import RawTable
from postloom.operators.bounded import collect_bounded
from postloom.operators.lineage import materialize
from postloom.sources.checked_store import ACCEPTED
from postloom.sources.folders import resolve_output_folder
from postloom.sources.inputs import read_source_files, read_table, read_verified
from postloom.sources.schemas import API_PAGE, LANDED_AT, PAYLOAD, PAYLOAD_HASH, RAW_ID
from postloom.sources.searches import read_searches
from postloom.sources.snapshots import publish_snapshot

log = logging.getLogger(__name__)

# This column is too sparse in the export for reliable type inference.
EXPORT_OVERRIDES = {"quoted_verified": "string"}


def csv_source_sync(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest the export's CSV records into the raw store and return each record's status and main fields.

    A record is accepted if it has exactly the 87 declared fields, with valid quoting and types.
    """
    field_names = "status_id user_id created_at text favorite_count hashtags is_quote quoted_verified"
    return _sync(
        spark,
        data_dir,
        out_dir,
        CsvFormat(),
        [F.col(f"{PAYLOAD}.{name}") for name in field_names.split()],
    )


def json_source_sync(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest the API's JSON records into the raw store and return each record's status and declared fields.

    A record is accepted if it is a single valid JSON object whose declared fields are absent, null or correctly typed.
    """
    output_cols = [
        F.col(f"{PAYLOAD}.id").alias("tweet_id"),
        F.col(f"{PAYLOAD}.text"),
        F.array_size(f"{PAYLOAD}.edit_history_tweet_ids").alias("edit_count"),
    ]
    return _sync(spark, data_dir, out_dir, JsonFormat(), output_cols)


def csv_files_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    collection: str | None = None,
    out_dir: str | None = None,
    incremental: bool = True,
) -> DataFrame:
    """Ingest the export's CSV files into ``raw_dataset_rows`` and return that table.

    Columns and line endings may vary between files. If given, ``files`` are ingested into ``data_dir`` as one
    ``collection``. Otherwise, the export's rows in ``source_files`` are ingested into ``out_dir``.
    An ``incremental`` sync skips payloads that already exist in their collection.
    """
    root = resolve_output_folder(spark, "raw_store", out_dir or files and data_dir)
    table = RawTable(spark, root, "raw_dataset_rows")
    export_format = ExportFileFormat()
    records = export_format.read(
        CsvFiles.of_source(spark, data_dir, dataset.SOURCE, files, collection)
    )
    log.info("%s", land_records(records, export_format, table, incremental))
    return table.read()


def json_files_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    out_dir: str | None = None,
    incremental: bool = True,
) -> DataFrame:
    """Losslessly ingest JSON Lines files (one API page per line) into ``raw_api_pages`` and return that table.

    A page is stored with its raw text in ``body`` if all declared fields are correctly typed, and rejected otherwise.
    If given, ``files`` are ingested into ``data_dir``. Otherwise, ``source_files`` is ingested into ``out_dir``.
    """
    table = RawTable(
        spark,
        resolve_output_folder(spark, "raw_store", out_dir or files and data_dir),
        "raw_api_pages",
    )
    if files:
        lines = spark.read.text(files).selectExpr(
            "_metadata.file_path AS file", "value AS body"
        )
    else:
        lines = split_into_lines(
            read_source_files(spark, data_dir, "jsonl", api.SOURCE)
        )
    log.info(
        "%s",
        land_records(
            lines.filter(F.col("body").rlike(r"\S")),
            ApiPageFormat(),
            table,
            incremental,
        ),
    )
    return table.read()


def csv_schema_discovery(
    spark: SparkSession,
    data_dir: str,
    *,
    files: str | None = None,
    collection: str | None = None,
    out_dir: str | None = None,
    overrides: Mapping[str, str] = EXPORT_OVERRIDES,
    rediscover: bool = False,
) -> DataFrame:
    """Infer and save the schema of CSV sources, sync with the saved schema, and profile each ingested column.

    ``overrides`` maps column names to explicit types. Later runs with the same ``out_dir`` reuse the saved
    schema unless ``rediscover`` is set. Without ``files``, all CSV rows of ``source_files`` are read.
    """
    csv_files = CsvFiles.of_source(spark, data_dir, None, files, collection)
    connection = CsvConnection(
        spark, resolve_output_folder(spark, "csv_connection", out_dir)
    )
    if rediscover or not connection.schema.exists():
        connection.discover(csv_files, overrides)
    log.info(
        "Landed %(accepted)d records and set %(rejected)d aside",
        connection.sync(csv_files),
    )
    return connection.profile()


def incremental_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_run_before: str = "2023-05-08",
) -> DataFrame:
    """Sync the export in two overlapping runs, deduplicating payloads, and return the stored records.

    The first run reads records ingested before ``first_run_before``; the second reads all records.
    """
    source_df = read_verified(spark, data_dir, "raw_dataset_rows")
    table = RawTable(
        spark, resolve_output_folder(spark, "raw_store", out_dir), "raw_dataset_rows"
    )
    for run_no, batch_df in enumerate(
        [source_df.filter(F.col(LANDED_AT) < first_run_before), source_df], 1
    ):
        log.info("%s", table.sync(batch_df, run_no))
    return table.read().selectExpr(
        "collection_name",
        f"{PAYLOAD_HASH} AS data_hash",
        f"{RAW_ID} AS raw_id",
        f"{PAYLOAD}.status_id",
        "run_no",
    )


def raw_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Export the API pages as CSV files, then read the files back and return their posts."""
    destination = CsvDestination(
        spark, resolve_output_folder(spark, "csv_export", out_dir), API_PAGE
    )
    log.info(
        "Exported %d pages",
        destination.write(read_verified(spark, data_dir, "raw_api_pages"), mode),
    )
    posts = destination.read().selectExpr(
        f"{RAW_ID} AS raw_id",
        f"posexplode({PAYLOAD}.data) AS (position, post)",
        f"{LANDED_AT} AS emitted_at",
    )
    return posts.selectExpr(
        "raw_id",
        "position",
        "emitted_at",
        "post.id AS tweet_id",
        "post.text",
        "post.public_metrics.like_count",
        "post.entities.hashtags.tag AS tags",
    )


def schema_discovery(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Infer and save the JSON source's schema: every field path, its types and their frequencies."""
    schema_df = discovery.infer_schema(
        discovery.count_fields(read_table(spark, data_dir, "source_records"))
    )
    snapshot_df, _ = publish_snapshot(
        schema_df, resolve_output_folder(spark, "json_schema", out_dir)
    )
    return snapshot_df


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSON fields added, removed or retyped in each sync, flagging changes that break the declared schema."""
    field_counts = materialize(
        discovery.count_fields(read_table(spark, data_dir, "source_records"))
    )
    return discovery.detect_schema_changes(
        field_counts, list(POST_STREAM_SCHEMA["properties"])
    )


def field_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of the export's 87 fields per collection."""
    return profiling.profile_fields(read_table(spark, data_dir, "raw_dataset_rows"))


def keyword_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    language: str = api.LANGUAGE,
    max_ngram_size: int = 3,
    limit: int = 100,
) -> DataFrame:
    """Return the n-grams used by the most authors in the export, as candidate search keywords."""
    posts = dataset.flatten(read_table(spark, data_dir, "raw_dataset_rows"))
    return profiling.find_popular_terms(
        posts.filter(F.col("language") == language), max_ngram_size, limit
    )


def keyword_subsets(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Partition the full export by configured keyword and return the posts in each subset.

    A post that matches several keywords appears in each of their subsets.
    """
    keywords = [search.query for search in read_searches(spark, data_dir)]
    matches = profiling.match_rows_by_keyword(
        read_verified(spark, data_dir, "raw_dataset_rows"), keywords
    )
    subsets, _ = publish_snapshot(
        matches,
        resolve_output_folder(spark, "subsets", out_dir),
        partition_by=["search_query"],
    )
    row_counts = collect_bounded(
        subsets.groupBy("search_query").count(), len(keywords), "subsets"
    ).to_pydict()
    log.info(
        "Rows per subset: %s",
        dict.fromkeys(keywords, 0) | dict(zip(*row_counts.values(), strict=True)),
    )
    return profiling.compute_subset_membership(subsets)


def _sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    record_format: RecordFormat,
    output_cols: list[Column],
) -> DataFrame:
    store = raw_store(
        spark,
        resolve_output_folder(spark, f"raw_{record_format.name}", out_dir),
        record_format,
    )
    counts = store.append(
        wrap_in_envelopes(read_table(spark, data_dir, "source_records"), record_format)
    )
    log.info("Landed %(accepted)d records and rejected %(rejected)d", counts)
    is_accepted = (F.col("outcome") == ACCEPTED).alias("landed")
    return store.read().select(
        "record_id", is_accepted, *output_cols, F.col(PAYLOAD_HASH).alias("data_hash")
    )
