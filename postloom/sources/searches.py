"""Search configurations, each mapping a query to the raw collections that store its results."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.operators.bounded import collect_bounded, create_local_df
from postloom.sources.inputs import read_table
from postloom.sources.schemas import INPUT_SCHEMAS

MAX_COLLECTIONS = 10_000


@dataclass(frozen=True)
class Search:
    query: str
    collections: tuple[str, ...]


def read_searches(
    spark: SparkSession,
    data_dir: str,
    collections_by_query: Mapping[str, Sequence[str]] | None = None,
) -> list[Search]:
    """Build searches from ``collections_by_query`` if given, otherwise from the ``search_configs`` table."""
    if collections_by_query is None:
        configs = collect_bounded(
            read_table(spark, data_dir, "search_configs"),
            MAX_COLLECTIONS,
            "collections",
        )
        collections_by_query = defaultdict(list)
        for config in configs.to_pylist():
            collections_by_query[config["search_query"]].append(
                config["collection_name"]
            )
    return [
        Search(query, tuple(sorted(set(collections_by_query[query]))))
        for query in sorted(collections_by_query)
    ]


def build_search_lookup(spark: SparkSession, searches: Sequence[Search]) -> DataFrame:
    """Build a broadcast lookup table mapping ``collection_name`` to ``search_query``."""
    pairs = [(name, search.query) for search in searches for name in search.collections]
    return F.broadcast(create_local_df(spark, INPUT_SCHEMAS["search_configs"], pairs))


def filter_by_collections(raw_df: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Filter raw rows to the collections in ``searches``. The predicate is pushed down to the scan."""
    collection_names = [name for search in searches for name in search.collections]
    return raw_df.filter(F.col("collection_name").isin(collection_names))


def with_search_query(raw_df: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Filter raw rows to ``searches`` and add ``search_query``, so all searches are processed in one pass."""
    return filter_by_collections(raw_df, searches).join(
        build_search_lookup(raw_df.sparkSession, searches), "collection_name"
    )
