"""Define and load the warehouse: seven typed tables without nulls, plus a quarantine table for invalid rows."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from postloom.cleaning import dataset
from postloom.cleaning.profiles import get_latest_profiles, fill_missing_description
from postloom.cleaning.validation import validate_not_null, validate_posts
from postloom.labelling.labeller import Labeller
from postloom.operators.actions import run_concurrently
from postloom.operators.joins import semi_join, union_all
from postloom.operators.ranking import max_row_per_key
from postloom.sources.checked_store import is_valid_row
from postloom.sources.database import Database, TableSpec
from postloom.sources.inputs import Star, star_folder
from postloom.sources.schemas import (
    RAW_LOCATION,
    STAR_SCHEMAS,
    STRING,
    TYPED_POST,
    fields,
    record,
)

log = logging.getLogger(__name__)

SEARCH_PARTITION = ("source", "search_query")
TABLES = {
    name: TableSpec(
        name,
        schema,
        partition_by=SEARCH_PARTITION if name == "tweets" else (),
        folder=star_folder(name),
    )
    for name, schema in STAR_SCHEMAS.items()
}
UNLABELLED_POSTS = replace(
    TABLES["tweets"], schema=TYPED_POST, folder="unlabelled_tweets"
)
QUARANTINE = TableSpec(
    "quarantine", record(fields("table_name record"), reasons=ArrayType(STRING))
)


def open_warehouse(
    spark: SparkSession,
    location: str,
    tables: Iterable[str] = tuple(TABLES),
    name: str | None = None,
    labelled: bool = True,
) -> Database:
    """Open the warehouse, creating the database, the given tables and the quarantine table if they do not exist."""
    specs = TABLES if labelled else {**TABLES, "tweets": UNLABELLED_POSTS}
    return Database(
        spark, location, [*(specs[table] for table in tables), QUARANTINE], name
    )


def to_quarantine_rows(table: str, validated_df: DataFrame) -> DataFrame:
    """Convert a table's rejected rows to quarantine rows, serialising their values as JSON."""
    payload = F.to_json(
        F.struct(*validated_df.drop("reasons").columns), {"ignoreNullFields": "false"}
    )
    return validated_df.filter(~is_valid_row()).select(
        F.lit(table).alias("table_name"), payload.alias("record"), "reasons"
    )


def _validate_rows(table: str, df: DataFrame) -> DataFrame:
    if table == "tweets":
        return validate_posts(df)
    return validate_not_null(
        fill_missing_description(df) if table == "users" else df, STAR_SCHEMAS[table]
    )


def load_star(
    warehouse: Database,
    clean_tables: Star,
    labeller: Labeller | None = None,
    max_rejected_share: float | None = None,
) -> dict[str, int]:
    """Load the clean tables, quarantine invalid rows and return the inserted row count per table.

    Existing rows are filtered out before labelling, so a rerun neither loads nor classifies them again.
    If more than ``max_rejected_share`` of the posts are invalid, the source is suspect and nothing is loaded.
    """
    validated_tables = {
        table: _validate_rows(table, df) for table, df in clean_tables.items()
    }
    if max_rejected_share is not None:
        [rejected_share] = (
            validated_tables["tweets"].agg(F.avg((~is_valid_row()).cast("int"))).first()
        )
        if (rejected_share or 0) > max_rejected_share:
            raise ValueError(
                f"{rejected_share:.1%} of the posts would be quarantined; {max_rejected_share:.1%} are allowed"
            )
    return load_validated(warehouse, validated_tables, labeller)


def load_validated(
    warehouse: Database, validated_tables: Star, labeller: Labeller | None = None
) -> dict[str, int]:
    """Load rows with no rejection ``reasons``, quarantine the rest and return the inserted row count per table."""

    def load_table(table: str) -> int:
        if table == QUARANTINE.name:
            incoming_df = union_all(
                to_quarantine_rows(name, df) for name, df in validated_tables.items()
            )
        else:
            columns = [
                name
                for name in warehouse.specs[table].schema.names
                if name in validated_tables[table].columns
            ]
            incoming_df = (
                validated_tables[table].filter(is_valid_row()).select(*columns)
            )
        new_df = warehouse.unseen(table, incoming_df)
        return warehouse.insert(
            table, labeller.label(new_df) if labeller and table == "tweets" else new_df
        )

    inserted_counts = run_concurrently(
        warehouse.spark, load_table, [*validated_tables, QUARANTINE.name]
    )
    log.info("Rows inserted into %s: %s", warehouse.name, inserted_counts)
    return inserted_counts


def select_searches(clean_tables: Star, source: str, queries: Sequence[str]) -> Star:
    """Filter the export's clean tables to the given searches: posts, one profile per author and distinct child rows."""
    filtered = {
        table: df.filter(F.col("search_query").isin(list(queries)))
        for table, df in clean_tables.items()
    }
    return {
        "tweets": filtered["tweets"].filter(F.col("source") == source),
        "users": get_latest_profiles(filtered["users"].drop("search_query")),
        **{
            table: filtered[table].select(*STAR_SCHEMAS[table].names).distinct()
            for table in dataset.CHILD_TABLES
        },
    }


def flatten_search(clean_tables: Star, source: str, query: str) -> Star:
    """Return one search's posts with at most one related row per table, for tools without one-to-many joins.

    Keeps each author's latest profile and each post's last mention, hashtag and URL, across all searches.
    """
    posts_df = clean_tables["tweets"].filter(
        (F.col("source") == source) & (F.col("search_query") == query)
    )
    authors_df = semi_join(
        clean_tables["users"].drop("search_query"), posts_df, ["user_id"]
    )
    last_child_rows = {
        table: max_row_per_key(
            semi_join(clean_tables[table], posts_df, ["tweet_id"]),
            ["tweet_id"],
            RAW_LOCATION.names,
        )
        for table in dataset.CHILD_TABLES
    }
    return {
        "tweets": posts_df,
        "users": get_latest_profiles(authors_df),
        **last_child_rows,
    }


def refresh_search(
    warehouse: Database,
    source: str,
    search_query: str,
    posts_df: DataFrame,
    labeller: Labeller | None = None,
) -> None:
    """Overwrite one search's partition with the valid rows of ``posts_df``. Other searches' files are untouched."""
    validated_df = validate_posts(posts_df)
    warehouse.absorb({QUARANTINE.name: to_quarantine_rows("tweets", validated_df)})
    valid_df = validated_df.filter(is_valid_row())
    partition = {"source": source, "search_query": search_query}
    warehouse.replace_partition(
        "tweets", partition, labeller.label(valid_df) if labeller else valid_df
    )
