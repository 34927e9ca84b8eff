"""Record counts over time and by label for the raw-data, sentiment and trend views."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.sentiment import SENTIMENTS, sentiment_score
from postloom.functions.times import explode_time_grains, hour_start
from postloom.operators.joins import union_all
from postloom.sources.schemas import LABEL_TASKS

TREND_TASKS = ("sentiment", "emotion")


def compute_overview(tweets: DataFrame) -> DataFrame:
    return tweets.agg(
        F.count("*").alias("records"),
        F.count_distinct("tweet_id").alias("posts"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def compute_sentiment_totals(tweets: DataFrame) -> DataFrame:
    return tweets.agg(
        F.count("*").alias("records"),
        *(F.count_if(F.col("sentiment") == label).alias(label) for label in SENTIMENTS),
        F.avg(sentiment_score()).alias("mean_score"),
    )


def _count_by_period(tweets: DataFrame, *columns: str) -> DataFrame:
    """Count by hour, then emit each count at hour and day grain, so only aggregated rows are duplicated."""
    hourly_counts = tweets.groupBy(
        hour_start(F.col("created_at")).alias("hour"), *columns
    ).count()
    return hourly_counts.select(
        explode_time_grains(F.col("hour"), "period_start"), *columns, "count"
    )


def _sum_counts(counts: DataFrame, *group_columns: str) -> DataFrame:
    return counts.groupBy(*group_columns).agg(F.sum("count").alias("records"))


def compute_timeline(tweets: DataFrame) -> DataFrame:
    return _sum_counts(_count_by_period(tweets), "grain", "period_start")


def compute_label_totals(tweets: DataFrame) -> DataFrame:
    counts = tweets.groupBy(*LABEL_TASKS).count()
    return _sum_counts(
        counts.unpivot("count", list(LABEL_TASKS), "task", "label"), "task", "label"
    )


def label_timeline(tweets: DataFrame, tasks: Sequence[str]) -> DataFrame:
    labels = _count_by_period(tweets, *tasks).unpivot(
        ["grain", "period_start", "count"], list(tasks), "task", "label"
    )
    return _sum_counts(labels, "task", "grain", "period_start", "label")


def count_labels_by_hour_of_day(tweets: DataFrame, tasks: Sequence[str]) -> DataFrame:
    counts = tweets.groupBy(F.hour("created_at").alias("hour_of_day"), *tasks).count()
    labels = counts.unpivot(["hour_of_day", "count"], list(tasks), "task", "label")
    share = F.col("records") / F.sum("records").over(
        Window.partitionBy("task", "hour_of_day")
    )
    return _sum_counts(labels, "task", "hour_of_day", "label").withColumn(
        "share", share
    )


def cube(tweets: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count records, posts and authors for every combination of dimensions; null marks a rolled-up dimension.

    A plain cube with two distinct counts over four dimensions would shuffle each row 48 times. Instead, IDs are
    first grouped by the set of cube cells they occur in, which is bounded by the cube's size. Nearly all IDs share
    a few such sets, and only those sets are rolled up.
    """
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]

    def count_distinct_ids(id_column: str, measure: str) -> DataFrame:
        return (
            tweets.groupBy(id_column)
            .agg(F.sort_array(F.collect_set(F.struct(*dimensions))).alias("cells"))
            .groupBy("cells")
            .agg(F.min(id_column).alias("pattern"), F.count("*").alias("ids"))
            .select("pattern", "ids", F.inline("cells"))
            .groupingSets(
                [["pattern", *subset] for subset in subsets], "pattern", *dimensions
            )
            .agg(F.max("ids").alias(measure))
            .drop("pattern")
        )

    record_counts = (
        tweets.groupBy(*dimensions)
        .count()
        .cube(*dimensions)
        .agg(F.sum("count").alias("records"))
    )
    counts = union_all(
        [
            record_counts,
            count_distinct_ids("tweet_id", "posts"),
            count_distinct_ids("user_id", "authors"),
        ]
    )
    return counts.groupBy(*dimensions).agg(
        *(F.sum(name).alias(name) for name in ("records", "posts", "authors"))
    )
