"""Jobs that transform the raw documents in a data directory into clean tables."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.cleaning import api, dataset
from postloom.cleaning.validation import (
    VALIDATED_POST_SCHEMA,
    validate_posts,
    rejection_reason_counts,
)
from postloom.operators.bounded import collect_bounded, create_local_df
from postloom.operators.joins import union_all
from postloom.sources.checked_store import ValidatedStore
from postloom.sources.database import Database, TableSpec
from postloom.sources.folders import resolve_output_folder
from postloom.sources.formats import FileFormat
from postloom.sources.inputs import read_table, read_verified
from postloom.sources.schemas import (
    CLEAN_POST,
    LONG,
    RAW_LOCATION,
    STRING,
    fields,
    record,
)
from postloom.sources.searches import read_searches, build_search_lookup

log = logging.getLogger(__name__)


def api_clean_star(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    source: str = api.SOURCE,
    search_query: str = api.SEARCH_QUERY,
    source_format: str = "parquet",
    source_options: Mapping[str, str] | None = None,
    sink_format: str = "parquet",
    sink_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clean the API pages into the seven star schema tables and return the row count written to each.

    Rows that already exist in a table are skipped. Pages are read from ``raw_api_pages.<source_format>``.
    """
    pages = read_verified(
        spark,
        data_dir,
        "raw_api_pages",
        FileFormat(source_format, source_options or {}),
    )
    sink = FileFormat(sink_format, sink_options or {})
    clean_db = Database(
        spark,
        resolve_output_folder(spark, "clean_api", out_dir),
        api.CLEAN_TABLES,
        storage=sink,
    )
    write_results = clean_db.absorb(api.clean_star(pages, source, search_query))
    report = [(f"clean_{name}", result.count) for name, result in write_results.items()]
    return create_local_df(spark, record(table_name=STRING, row_count=LONG), report)


def dataset_clean_star(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    source: str = dataset.SOURCE,
    searches: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Clean each search's collections into five shared tables and return inserted row counts by search and table.

    ``searches`` maps a search query to its collections; by default all configured searches run, in one pass.
    """
    selected_searches = read_searches(spark, data_dir, searches)
    star = dataset.clean_star(
        read_verified(spark, data_dir, "raw_dataset_rows"), selected_searches, source
    )
    clean_db = Database(
        spark,
        resolve_output_folder(spark, "clean_dataset", out_dir),
        dataset.CLEAN_TABLES,
    )
    inserted = union_all(
        result.inserted.select(
            "search_query", F.lit(f"clean_{name}").alias("table_name")
        )
        for name, result in clean_db.absorb(star).items()
    )
    counts = {
        (search.query, f"clean_{name}"): 0
        for search in selected_searches
        for name in star
    }
    for row in collect_bounded(
        inserted.groupBy(*inserted.columns).count(), len(counts), "counts"
    ).to_pylist():
        counts[row["search_query"], row["table_name"]] = row["count"]
    report = [(*key, count) for key, count in counts.items()]
    return create_local_df(
        spark, record(fields("search_query table_name"), row_count=LONG), report
    )


def api_latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest profile across all API pages."""
    return api.users(read_table(spark, data_dir, "raw_api_pages"))


def api_post_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct mentions, URLs and hashtags of API posts in one DataFrame."""
    pages = read_table(spark, data_dir, "raw_api_pages")
    return _union_entities(
        mentions=api.mentions(pages), urls=api.urls(pages), hashtags=api.hashtags(pages)
    )


def api_post_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-confidence entity annotations and the context annotations of API posts in one DataFrame."""
    pages = read_table(spark, data_dir, "raw_api_pages")
    dfs_by_kind = {
        "annotation": api.annotations(pages),
        "context": api.context_annotations(pages),
    }
    return union_all(
        df.select(F.lit(kind), "*").toDF("kind", "tweet_id", "category", "name")
        for kind, df in dfs_by_kind.items()
    )


def dataset_latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile of every author in the export, for each configured search."""
    raw_rows = read_table(spark, data_dir, "raw_dataset_rows")
    return dataset.users(
        dataset.flatten_searches(raw_rows, read_searches(spark, data_dir))
    )


def dataset_post_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct mentions, URLs and hashtags of posts across all export collections in one DataFrame."""
    flattened = dataset.flatten(read_table(spark, data_dir, "raw_dataset_rows"))
    return _union_entities(**dataset.extract_child_records(flattened)).distinct()


def integrate_sources(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the clean posts from both sources to one table, filling counts missing from the export with 0.

    The table is declared with the full schema, so the sources can be loaded in either order.
    """
    pages = read_verified(spark, data_dir, "raw_api_pages")
    flat = dataset.flatten_searches(
        read_verified(spark, data_dir, "raw_dataset_rows"),
        read_searches(spark, data_dir),
    )
    table_spec = TableSpec("posts", CLEAN_POST, partition_by=("source", "search_query"))
    database = Database(
        spark, resolve_output_folder(spark, "integrated", out_dir), [table_spec]
    )
    database.absorb(
        {
            "posts": union_all(
                [api.posts(pages), dataset.with_absent_counts(dataset.posts(flat))]
            )
        }
    )
    return database.table("posts")


def validate_and_quarantine(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate every raw post against the warehouse schema and return each with its rejection reasons.

    Valid posts are stored with warehouse types. Invalid posts are quarantined with their raw values for repair.
    """
    api_posts = api.extract_post_snapshots(
        read_verified(spark, data_dir, "raw_api_pages")
    )
    export_posts = (
        dataset.flatten(read_verified(spark, data_dir, "raw_dataset_rows"))
        .join(
            build_search_lookup(spark, read_searches(spark, data_dir)),
            "collection_name",
            "left",
        )
        .withColumns({"source": F.lit(dataset.SOURCE), "position": F.lit(0)})
        .transform(dataset.with_absent_counts)
        .select(*api_posts.columns)
    )
    store = ValidatedStore(
        spark,
        resolve_output_folder(spark, "validated", out_dir),
        record(RAW_LOCATION, VALIDATED_POST_SCHEMA),
    )
    log.info(
        "Validated posts: %s",
        store.append(
            validate_posts(api_posts.union(export_posts)), **rejection_reason_counts()
        ),
    )
    return store.read().select(
        "source", "raw_id", "position", "tweet_id", "created_at", "reasons"
    )


def _union_entities(
    mentions: DataFrame, urls: DataFrame, hashtags: DataFrame
) -> DataFrame:
    return union_all(
        [
            mentions.selectExpr(
                "'mention' AS kind", "tweet_id", "username AS value", "user_id"
            ),
            urls.selectExpr("'url' AS kind", "tweet_id", "display_url AS value"),
            hashtags.selectExpr("'hashtag' AS kind", "tweet_id", "tag AS value"),
        ]
    )
