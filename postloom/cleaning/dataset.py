"""Transform raw CSV export rows into the five clean tables shared by all searches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.cleaning.profiles import get_latest_profiles, fill_missing_description
from postloom.operators.ranking import max_row_per_key
from postloom.sources.database import TableSpec
from postloom.sources.inputs import Star
from postloom.sources.schemas import (
    CHILD_SCHEMAS,
    CLEAN_POST,
    INPUT_SCHEMAS,
    PAYLOAD,
    RAW_ID,
    RAW_LOCATION,
    STRING,
    USER,
    record,
    require_schema,
)
from postloom.sources.searches import Search, with_search_query

SOURCE = "dataset"
MISSING_COUNT_COLUMNS = ("reply_count", "quote_count")

_POST_SCHEMA = record(
    {
        field.name: field.dataType
        for field in CLEAN_POST
        if field.name not in MISSING_COUNT_COLUMNS
    }
)
CHILD_TABLES = ("mentions", "hashtags", "urls")
CLEAN_TABLES = (
    TableSpec("tweets", _POST_SCHEMA, partition_by=("source", "search_query")),
    TableSpec("users", record(USER, search_query=STRING)),
    *(
        TableSpec(name, record(CHILD_SCHEMAS[name], RAW_LOCATION, search_query=STRING))
        for name in CHILD_TABLES
    ),
)

# Maps star schema columns to their source fields in the export.
_FIELDS = {
    "tweet_id": "status_id",
    "user_id": "user_id",
    "created_at": "created_at",
    "language": "lang",
    "text": "text",
    "retweet_count": "retweet_count",
    "like_count": "favorite_count",
    "parent_id": "reply_to_status_id",
    "name": "name",
    "username": "screen_name",
    "description": "description",
    "followers_count": "followers_count",
    "following_count": "friends_count",
    "tweet_count": "statuses_count",
    "listed_count": "listed_count",
    "mentioned_ids": "mentions_user_id",
    "mentioned_names": "mentions_screen_name",
    "display_url": "urls_url",
    "tags": "hashtags",
}


def flatten(raw_rows: DataFrame) -> DataFrame:
    """Flatten each row's payload into star schema columns. Unused fields are pruned from the scan."""
    flattened = raw_rows.selectExpr(
        "*", *(f"{PAYLOAD}.{field} AS {name}" for name, field in _FIELDS.items())
    )
    return flattened.drop(PAYLOAD).withColumnRenamed(RAW_ID, "raw_id")


def flatten_searches(raw_rows: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Flatten the rows in the given searches' collections and add their ``search_query``."""
    require_schema(raw_rows, INPUT_SCHEMAS["raw_dataset_rows"])
    return with_search_query(flatten(raw_rows), searches)


def posts(flattened: DataFrame, source: str = SOURCE) -> DataFrame:
    return (
        flattened.withColumn("source", F.lit(source))
        .select(*_POST_SCHEMA.names)
        .distinct()
    )


def with_absent_counts(rows: DataFrame) -> DataFrame:
    """Add the count columns missing from the export, defaulting to 0. Nulls in existing columns are preserved."""
    return rows.withColumns(
        {name: F.lit(0) for name in MISSING_COUNT_COLUMNS if name not in rows.columns}
    )


def users(flattened: DataFrame) -> DataFrame:
    """Return the latest profile for each author within each search."""
    return fill_missing_description(
        get_latest_profiles(
            flattened.select("search_query", *USER.names), ["search_query"]
        )
    )


def extract_child_records(flattened: DataFrame, *extra_cols: str) -> Star:
    """Extract the mentions, hashtags and URLs from each row, identified by ``raw_id`` and ``position``.

    Hashtags are split on spaces. Mentions and URLs remain space-delimited strings, as in the export.
    """
    base_cols = (*extra_cols, "raw_id", "tweet_id")
    mentions = flattened.selectExpr(
        *base_cols,
        "0 AS position",
        "mentioned_ids AS user_id",
        "mentioned_names AS username",
    )
    return {
        "mentions": mentions.dropna(subset=CHILD_SCHEMAS["mentions"].names),
        "hashtags": flattened.select(
            *base_cols, F.posexplode(F.split("tags", " ")).alias("position", "tag")
        ),
        "urls": flattened.selectExpr(*base_cols, "0 AS position", "display_url").filter(
            "display_url IS NOT NULL"
        ),
    }


def clean_star(
    raw_rows: DataFrame, searches: Sequence[Search], source: str = SOURCE
) -> Star:
    """Build the five clean tables for all searches. Child rows keep the raw location of their last occurrence."""
    flattened = flatten_searches(raw_rows, searches)
    child_tables = {
        name: max_row_per_key(
            rows, ["search_query", *CHILD_SCHEMAS[name].names], RAW_LOCATION.names
        )
        for name, rows in extract_child_records(flattened, "search_query").items()
    }
    return {
        "tweets": posts(flattened, source),
        "users": users(flattened),
        **child_tables,
    }


def explode_list_fields(tables: Star) -> Star:
    """Explode the export's space-delimited mentions and URLs into one row per value.

    User IDs and usernames are paired by position; a missing username defaults to an empty string.
    """

    def split_values(column: str) -> Column:
        return F.array_remove(F.split(column, " "), "").alias(column)

    mentions = tables["mentions"].select(
        "tweet_id",
        F.inline(F.arrays_zip(split_values("user_id"), split_values("username"))),
    )
    urls = tables["urls"].select(
        "tweet_id", F.explode(split_values("display_url")).alias("display_url")
    )
    valid_mentions = mentions.filter("user_id IS NOT NULL").fillna("", ["username"])
    return {**tables, "mentions": valid_mentions.distinct(), "urls": urls.distinct()}
