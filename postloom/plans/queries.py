"""Jobs that load and maintain a warehouse from the tables in a data directory."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.cleaning import api, dataset
from postloom.dashboard.content import with_tags
from postloom.dashboard.refresh import get_chart_store, refresh_charts
from postloom.ingest.csv_files import CsvFiles
from postloom.ingest.files import NamedFieldsFormat, land_records
from postloom.ingest.raw_table import RawTable
from postloom.labelling.registry import LEXICON_CHARS, Models, build_labeller
from postloom.operators.actions import run_concurrently
from postloom.operators.joins import union_all
from postloom.plans import loads, upkeep
from postloom.plans.backlog import unloaded_rows
from postloom.plans.mapped_source import SourceMapping
from postloom.plans.merges import CurrentCounts, CurrentUsers
from postloom.plans.sweep import Sweep
from postloom.plans.warehouse import (
    flatten_search,
    load_star,
    open_warehouse,
    refresh_search,
)
from postloom.sources.database import Database, TableSpec
from postloom.sources.folders import resolve_output_folder
from postloom.sources.formats import FileFormat
from postloom.sources.inputs import (
    read_star,
    read_table,
    read_verified,
    star_folder,
    list_star_tables,
)
from postloom.sources.schemas import STAR_SCHEMAS
from postloom.sources.searches import read_searches

log = logging.getLogger(__name__)

# Maps each post column to its name in the forum export.
FORUM_COLUMNS = {
    "tweet_id": "Entry No",
    "user_id": "member.id",
    "created_at": "posted",
    "language": "locale",
    "text": "body",
    "like_count": "upvotes",
    "reply_count": "answers",
    "tags": "keywords",
}


def api_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    database: str | None = None,
    search_query: str = api.SEARCH_QUERY,
    models: Models = None,
    lexicon_chars: int | None = LEXICON_CHARS,
    max_rejected_share: float | None = None,
) -> DataFrame:
    """Clean the API pages, label the English posts, load all seven warehouse tables and return the posts table.

    Rows that do not conform to the warehouse types are quarantined. Reruns are incremental and idempotent: they
    read only newly landed files. The default lexicon reads up to ``lexicon_chars`` code points of each text.
    """
    root = resolve_output_folder(spark, "load", out_dir)
    labeller = build_labeller(spark, data_dir, models, lexicon_chars)
    with unloaded_rows(
        spark, data_dir, "raw_api_pages", root, search_query
    ) as pages_df:
        result = loads.load_api(
            pages_df,
            root,
            labeller,
            search_query,
            api.LANGUAGE,
            database,
            max_rejected_share,
        )
    return result.warehouse.table("tweets")


def dataset_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    database: str | None = None,
    source: str = dataset.SOURCE,
    searches: Mapping[str, Sequence[str]] | None = None,
    models: Models = None,
    lexicon_chars: int | None = LEXICON_CHARS,
    max_rejected_share: float | None = None,
    split_lists: bool = False,
) -> DataFrame:
    """Clean and label the export for every search, load five warehouse tables and return the posts table.

    ``searches`` maps a search query to its collections; by default all configured searches are loaded. The export
    stores mentions and URLs as space-delimited strings; ``split_lists`` explodes them into one row per value.
    """
    root = resolve_output_folder(spark, "load", out_dir)
    labeller = build_labeller(spark, data_dir, models, lexicon_chars)
    selected = read_searches(spark, data_dir, searches)
    with unloaded_rows(
        spark, data_dir, "raw_dataset_rows", root, source, selected, split_lists
    ) as raw_df:
        result = loads.load_dataset(
            raw_df,
            selected,
            root,
            labeller,
            source,
            database,
            max_rejected_share,
            split_lists,
        )
    return result.warehouse.table("tweets")


def raw_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    models: Models = None,
) -> DataFrame:
    """Run the pipeline end to end: load both sources into one warehouse, then refresh the dashboard from it.

    Texts are labelled without truncation, and mentions and URLs are counted individually. Returns each chart's
    stored points and records.
    """
    root = resolve_output_folder(spark, "platform", out_dir)
    api_to_warehouse(spark, data_dir, out_dir=root, models=models, lexicon_chars=None)
    dataset_to_warehouse(
        spark,
        data_dir,
        out_dir=root,
        models=models,
        lexicon_chars=None,
        split_lists=True,
    )
    return refresh_charts(
        read_star(spark, root), get_chart_store(spark, f"{root}/dashboard")
    )


def new_source_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files: str | None = None,
    source: str = "forum",
    search_query: str = "reviews",
    columns: Mapping[str, str] = FORUM_COLUMNS,
    time_format: str = "dd/MM/yyyy HH:mm:ss",
    list_separator: str = ";",
    models: Models = None,
) -> DataFrame:
    """Land, map, label and load a new CSV source from configuration alone, and return its posts with their tags.

    Reads from ``files`` if given, otherwise from the source's rows in ``source_files``. The job is idempotent.
    """
    mapping = SourceMapping(source, search_query, columns, time_format, list_separator)
    root = resolve_output_folder(spark, "load", out_dir)
    labeller = build_labeller(spark, data_dir, models)
    raw_table = RawTable(spark, f"{root}/sources/{source}", "raw_named_fields")
    records = CsvFiles.of_source(
        spark, data_dir, source, files, f"raw_{source}"
    ).records()
    log.info(
        "%s", land_records(records, NamedFieldsFormat(), raw_table, incremental=True)
    )
    warehouse = open_warehouse(spark, root, ["tweets", "hashtags"])
    with unloaded_rows(
        spark, raw_table.data_dir, "raw_named_fields", root, mapping
    ) as landed_df:
        mapping.load(landed_df, warehouse, labeller)
    return with_tags(
        warehouse.table("tweets").filter(F.col("source") == source),
        warehouse.table("hashtags"),
    )


def load_across_formats(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    runs: Sequence[Sequence[str]] = (("json", "orc"), ("orc", "json")),
    options: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Write the API pages in one file format, clean them into tables in another, and return the posts read back.

    Each entry in ``runs`` is a (source format, sink format) pair. ``options`` maps a format to its Spark options.
    """
    pages_df = read_verified(spark, data_dir, "raw_api_pages")
    root = resolve_output_folder(spark, "formats", out_dir)

    def load_format_pair(formats: tuple[str, str]) -> DataFrame:
        source, sink = (
            FileFormat(name, (options or {}).get(name, {})) for name in formats
        )
        folder = f"{root}/{source.name}_to_{sink.name}"
        raw_table = RawTable(spark, folder, "raw_api_pages", source)
        raw_table.sync(pages_df, raw_table.next_run_no(), incremental=False)
        clean_db = Database(
            spark, f"{folder}/clean_api", api.CLEAN_TABLES, storage=sink
        )
        with source.parsed_once(raw_table.read()) as raw_df:
            results = clean_db.absorb(api.clean_star(raw_df))
        log.info(
            "Rows written to %s: %s",
            clean_db.location,
            {name: result.count for name, result in results.items()},
        )
        posts_df = with_tags(
            clean_db.table("tweets").drop("source", "search_query"),
            clean_db.table("hashtags"),
        )
        return posts_df.select(
            F.lit(source.name).alias("source_format"),
            F.lit(sink.name).alias("sink_format"),
            "*",
        )

    return union_all(
        run_concurrently(
            spark, load_format_pair, dict.fromkeys(map(tuple, runs))
        ).values()
    )


def search_star_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    source: str = dataset.SOURCE,
    search_query: str = "season 8",
) -> DataFrame:
    """Load one search from the shared clean tables, keeping each post's last mention, URL and hashtag.

    Returns each of the search's posts with the three values that were loaded for it.
    """
    root = resolve_output_folder(spark, "search_load", out_dir)
    star = dataset.clean_star(
        read_verified(spark, data_dir, "raw_dataset_rows"),
        read_searches(spark, data_dir),
    )
    clean_tables = loads.store_clean_tables(
        star, f"{root}/clean_dataset", dataset.CLEAN_TABLES
    )
    search_tables = flatten_search(clean_tables, source, search_query)
    mart = open_warehouse(spark, f"{root}/search_mart", search_tables, labelled=False)
    load_star(mart, search_tables)
    return (
        search_tables["tweets"]
        .select("tweet_id")
        .dropna()
        .distinct()
        .join(
            mart.table("mentions").toDF(
                "tweet_id", "mention_user_id", "mention_username"
            ),
            "tweet_id",
            "left",
        )
        .join(mart.table("urls"), "tweet_id", "left")
        .join(mart.table("hashtags"), "tweet_id", "left")
    )


def sweep_restart_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Interrupt and resume a sweep of all configured searches, then report row counts per search.

    The first run stops one search between the clean and load stages. The second determines the remaining work
    from the stored outputs, as it would after a crash.
    """
    raw_df = read_verified(spark, data_dir, "raw_dataset_rows")
    sweep = Sweep(
        spark,
        resolve_output_folder(spark, "sweep", out_dir),
        read_searches(spark, data_dir),
    )
    sweep.run(
        raw_df,
        stop_before=lambda search, stage: search == sweep.searches[0]
        and stage == "load",
    )
    if failures := sweep.run(raw_df):
        raise RuntimeError(f"The sweep in {sweep.path} is incomplete: {failures}")
    return sweep.report()


def search_full_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    source: str = dataset.SOURCE,
    search_query: str = "movie",
    models: Models = None,
) -> DataFrame:
    """Overwrite one search's posts with a fresh extract, then return summary statistics for every search.

    If ``out_dir`` contains a loaded warehouse, its posts are refreshed in place and the new posts are labelled.
    Otherwise the job runs on an unlabelled copy of the posts in ``data_dir``.
    """
    root = resolve_output_folder(spark, "refresh", out_dir)
    searches = [
        search
        for search in read_searches(spark, data_dir)
        if search.query == search_query
    ]
    flattened_df = dataset.flatten_searches(
        read_verified(spark, data_dir, "raw_dataset_rows"), searches
    )
    in_place = "tweets" in list_star_tables(spark, root)
    warehouse = open_warehouse(spark, root, ["tweets"], labelled=in_place)
    if not in_place and warehouse.is_empty("tweets"):
        warehouse.insert("tweets", read_table(spark, data_dir, "wh_tweets"))
    labeller = build_labeller(spark, data_dir, models) if in_place else None
    refresh_search(
        warehouse, source, search_query, dataset.posts(flattened_df, source), labeller
    )
    return (
        warehouse.table("tweets")
        .groupBy("source", "search_query")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("tweet_id").alias("posts"),
            F.sum("like_count").alias("likes"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )


def users_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the landed profiles from both sources into the users table, keeping the latest profile per user."""
    profiles_by_source = {
        api.SOURCE: api.extract_user_snapshots(
            read_verified(spark, data_dir, "raw_api_pages")
        ),
        dataset.SOURCE: dataset.flatten(
            read_verified(spark, data_dir, "raw_dataset_rows")
        ),
    }
    users = CurrentUsers(spark, resolve_output_folder(spark, "current_users", out_dir))
    users.seed(read_table(spark, data_dir, "wh_users"))
    log.info(
        "Users: %(inserted)d inserted, %(updated)d updated, %(rejected)d rejected",
        users.merge(profiles_by_source),
    )
    return users.table.read()


def post_counts_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    language: str = api.LANGUAGE,
) -> DataFrame:
    """Upsert re-fetched API posts into the engagement counts table, keeping one current row per post."""
    snapshots_df = api.extract_post_snapshots(
        read_verified(spark, data_dir, "raw_api_pages")
    )
    counts = CurrentCounts(
        spark, resolve_output_folder(spark, "current_counts", out_dir)
    )
    counts.seed(read_table(spark, data_dir, "wh_tweets"))
    merge_metrics = counts.merge(snapshots_df.filter(F.col("language") == language))
    log.info("Posts: %(inserted)d inserted, %(updated)d updated", merge_metrics)
    return counts.table.read()


def warehouse_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Copy the warehouse into a new database of typed, deduplicated tables sorted by key."""
    specs = [
        TableSpec(name, schema, folder=star_folder(name))
        for name, schema in STAR_SCHEMAS.items()
    ]
    target = Database(
        spark, resolve_output_folder(spark, "rebuilt", out_dir), specs, database
    )
    return upkeep.rebuild_tables(read_star(spark, data_dir), target)


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key in the star schema, count orphan rows and rows that would fan out in a join."""
    return upkeep.audit_star(read_star(spark, data_dir))
