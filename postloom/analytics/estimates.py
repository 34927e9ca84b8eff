"""Approximate aggregates using fixed-size sketches: a single scan, with shuffle size independent of row count."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.times import week_start
from postloom.operators.lineage import materialize
from postloom.operators.partitions import repartition_evenly

# 2**14 registers or samples give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14
# Samples per level of a KLL quantile sketch, giving a normalized rank error of about 0.07%.
QUANTILE_SAMPLES = 4096
# Counters per frequent-items sketch, keeping the count error below 0.04% of the total row count.
TRACKED_ITEMS = 10_000
MERGE_GROUPS = 256


def _build_sketches(
    df: DataFrame, keys: Sequence[str], build: Column, merge: Column
) -> DataFrame:
    """Aggregate ``value`` with ``build`` into one ``sketch`` per key, with the non-null count in ``records``.

    Each input partition produces a sketch per key. A two-stage merge avoids sending them all to a single task.
    """
    grouped = df.groupBy(*keys, F.spark_partition_id() % MERGE_GROUPS)
    partial_sketches = grouped.agg(
        build.alias("sketch"), F.count("value").alias("records")
    )
    return partial_sketches.groupBy(*keys).agg(
        merge.alias("sketch"), F.sum("records").alias("records")
    )


def _hash_author_ids(tweets: DataFrame) -> DataFrame:
    """Hash ``user_id`` into the sketch input column ``value``, because sketches ignore empty strings."""
    return tweets.withColumn("value", F.xxhash64("user_id"))


def daily_audiences(tweets: DataFrame) -> DataFrame:
    """Return a HyperLogLog ``sketch`` of authors and a ``records`` count per search and day."""
    with_day = _hash_author_ids(tweets).withColumn(
        "day", F.col("created_at").cast("date")
    )
    return _build_sketches(
        with_day,
        ["search_query", "day"],
        F.hll_sketch_agg("value", SKETCH_BITS),
        F.hll_union_agg("sketch"),
    )


def estimate_audience_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct authors using only the output of :func:`daily_audiences`."""
    periods = daily_sketches.withColumns(
        {
            "week": week_start(F.col("day")),
            "first_day": F.min("day").over(Window.partitionBy("search_query")),
        }
    ).selectExpr(
        "*",
        "stack(3, 'day', day, 'week', week, 'all', first_day) AS (grain, period_start)",
    )
    return periods.groupBy("search_query", "grain", "period_start").agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors"),
    )


def estimate_audience_overlap(tweets: DataFrame) -> DataFrame:
    """Estimate the intersection and union sizes of the author sets for each pair of searches.

    Returns one row per pair. Pairs are generated from the numbered search queries alone, then repartitioned
    evenly across tasks before the sketches are joined in.
    """
    build = F.theta_sketch_agg("value", SKETCH_BITS)
    merge = F.theta_union_agg("sketch", SKETCH_BITS)
    sketches = materialize(
        _build_sketches(_hash_author_ids(tweets), ["search_query"], build, merge).drop(
            "records"
        )
    )
    queries = sketches.select(
        "search_query",
        F.row_number().over(Window.orderBy("search_query")).alias("number"),
    )
    exploded = repartition_evenly(queries).withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("number") - 1))
    )
    pairs = repartition_evenly(
        queries.toDF("query_a", "number").join(
            exploded.toDF("query_b", "number"), "number"
        )
    )
    joined = pairs.join(sketches.toDF("query_a", "a"), "query_a").join(
        sketches.toDF("query_b", "b"), "query_b"
    )
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS))
    overlap_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return joined.select(
        "query_a",
        "query_b",
        overlap_size.alias("shared_authors"),
        union_size.alias("either_authors"),
    )


def estimate_like_quantiles(tweets: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Estimate like-count percentiles per search and sentiment. Each estimate is an observed value."""
    sketches = _build_sketches(
        tweets.withColumn("value", F.col("like_count").cast("long")),
        ["search_query", "sentiment"],
        build=F.kll_sketch_agg_bigint("value", QUANTILE_SAMPLES),
        merge=F.kll_merge_agg_bigint("sketch", QUANTILE_SAMPLES),
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percent / 100 for percent in percents])
    )
    exploded = sketches.select(
        "*", F.explode(F.map_from_arrays(F.lit(list(percents)), quantiles))
    )
    return exploded.selectExpr(
        "search_query",
        "sentiment",
        "key AS percent",
        "records",
        "int(value) AS like_count",
    )


def find_frequent_tags(hashtags: DataFrame, min_share: float) -> DataFrame:
    """Return all tags with at least ``min_share`` of occurrences. May include tags up to 20% below that threshold."""
    share_threshold = 0.9 * min_share
    max_items_tracked = max(TRACKED_ITEMS, math.ceil(50 / min_share))
    # Group by a constant key: a global aggregate would merge even on empty input, which top-k sketches don't support.
    merged_sketch = _build_sketches(
        hashtags.filter("tag <> ''").selectExpr("tag AS value", "'all' AS scope"),
        keys=["scope"],
        build=F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})"),
        merge=F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share_threshold)}))",
            "records",
        )
        .toDF("tag", "estimated_records", "total_records")
        .filter(F.col("estimated_records") >= share_threshold * F.col("total_records"))
    )
