"""Transform raw search API pages into the seven clean tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.cleaning.profiles import get_latest_profiles
from postloom.operators.ranking import min_row_per_key
from postloom.sources.database import TableSpec
from postloom.sources.inputs import Star
from postloom.sources.schemas import (
    CHILD_SCHEMAS,
    CLEAN_POST,
    INPUT_SCHEMAS,
    PAYLOAD,
    POST_COUNTS,
    RAW_ID,
    STRING,
    USER,
    USER_COUNTS,
    record,
    require_schema,
)

SOURCE = "twitter"
SEARCH_QUERY = "movie"
LANGUAGE = "en"
MIN_ANNOTATION_PROBABILITY = 0.9

CLEAN_TABLES = (
    TableSpec("tweets", CLEAN_POST),
    TableSpec("users", record(USER, location=STRING)),
    *(TableSpec(name, schema) for name, schema in CHILD_SCHEMAS.items()),
)

_POST_FIELDS = {
    "tweet_id": "id",
    "user_id": "author_id",
    "created_at": "created_at",
    "language": "lang",
    "text": "text",
    **{metric: f"public_metrics.{metric}" for metric in POST_COUNTS},
}
_USER_FIELDS = {
    "user_id": "id",
    **{name: name for name in ("name", "username", "description", "location")},
    **{metric: f"public_metrics.{metric}" for metric in USER_COUNTS},
}


def explode_page_elements(
    pages: DataFrame, array_path: str, columns: Mapping[str, str], *extra_cols: str
) -> DataFrame:
    """Explode a payload array into rows of ``raw_id``, ``position`` and ``columns`` (output name to field path).

    Exploding the array directly would read every nested field. Zipping the selected fields first
    enables nested column pruning.
    """
    zipped = F.arrays_zip(
        *(
            F.col(f"{PAYLOAD}.{array_path}.{path}").alias(name)
            for name, path in columns.items()
        )
    )
    elements = pages.select(
        F.col(RAW_ID).alias("raw_id"),
        F.posexplode(zipped).alias("position", "element"),
        *extra_cols,
    )
    return elements.select("raw_id", "position", *extra_cols, "element.*")


def extract_post_snapshots(
    pages: DataFrame, source: str = SOURCE, search_query: str = SEARCH_QUERY
) -> DataFrame:
    """Extract all posts from the pages, including duplicates, identified by ``raw_id`` and ``position``."""
    posts = explode_page_elements(pages, "data", _POST_FIELDS)
    with_metadata = posts.withColumns(
        {"source": F.lit(source), "search_query": F.lit(search_query)}
    )
    return with_metadata.select("raw_id", "position", *CLEAN_POST.names)


def extract_user_snapshots(pages: DataFrame) -> DataFrame:
    """Extract all user profiles from the pages, including duplicates."""
    return explode_page_elements(pages, "includes.users", _USER_FIELDS).drop(
        "raw_id", "position"
    )


def extract_post_texts(pages: DataFrame, language: str = LANGUAGE) -> DataFrame:
    """Return ``tweet_id`` and ``text`` for posts in ``language``, keeping the lexicographically first text per post."""
    posts = extract_post_snapshots(pages).filter(F.col("language") == language)
    return min_row_per_key(posts.select("tweet_id", "text").dropna(), ["tweet_id"])


def _explode_post_items(pages: DataFrame, array_path: str) -> DataFrame:
    posts = explode_page_elements(
        pages, "data", {"tweet_id": "id", "items": array_path}
    )
    return posts.select("tweet_id", F.explode("items").alias("item"))


def posts(
    pages: DataFrame, source: str = SOURCE, search_query: str = SEARCH_QUERY
) -> DataFrame:
    return (
        extract_post_snapshots(pages, source, search_query)
        .drop("raw_id", "position")
        .distinct()
    )


def users(pages: DataFrame) -> DataFrame:
    return get_latest_profiles(extract_user_snapshots(pages))


def mentions(pages: DataFrame) -> DataFrame:
    items = _explode_post_items(pages, "entities.mentions")
    return (
        items.selectExpr("tweet_id", "item.id AS user_id", "item.username")
        .dropna()
        .distinct()
    )


def hashtags(pages: DataFrame) -> DataFrame:
    return (
        _explode_post_items(pages, "entities.hashtags")
        .select("tweet_id", "item.tag")
        .distinct()
    )


def urls(pages: DataFrame) -> DataFrame:
    return (
        _explode_post_items(pages, "entities.urls")
        .select("tweet_id", "item.display_url")
        .distinct()
    )


def annotations(
    pages: DataFrame, min_probability: float = MIN_ANNOTATION_PROBABILITY
) -> DataFrame:
    """Return the named entities that the API detected in each post with a probability above ``min_probability``."""
    filtered = _explode_post_items(pages, "entities.annotations").filter(
        F.col("item.probability") > min_probability
    )
    return (
        filtered.selectExpr(
            "tweet_id", "item.type", "item.normalized_text AS annotation"
        )
        .dropna()
        .distinct()
    )


def context_annotations(pages: DataFrame) -> DataFrame:
    items = _explode_post_items(pages, "context_annotations")
    flattened = items.selectExpr(
        "tweet_id", "item.domain.name AS domain", "item.entity.name AS entity"
    )
    return flattened.dropna().distinct()


def clean_star(
    pages: DataFrame, source: str = SOURCE, search_query: str = SEARCH_QUERY
) -> Star:
    """Build all seven clean tables. Each reads only the nested columns it needs, so total I/O is about one scan."""
    require_schema(pages, INPUT_SCHEMAS["raw_api_pages"])
    return {
        "tweets": posts(pages, source, search_query),
        "users": users(pages),
        "mentions": mentions(pages),
        "hashtags": hashtags(pages),
        "urls": urls(pages),
        "annotations": annotations(pages),
        "context_annotations": context_annotations(pages),
    }
