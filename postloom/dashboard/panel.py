"""Trend, user, graph and sunburst charts that share one filter panel."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.dashboard.filters import (
    Filter,
    restrict_star_to_posts,
    group_charts_by_filters,
    filter_posts,
)
from postloom.dashboard.people import get_current_profiles, compute_profile_means
from postloom.graph.mentions import get_interactions_with_likes, get_most_liked_pairs
from postloom.operators.joins import semi_join, union_all
from postloom.operators.lineage import materialize
from postloom.sources.inputs import Star

TABLE_ROWS = 20
GRAPH_EDGES = 50

_CHARTED_COLUMNS = (
    "tweet_id",
    "user_id",
    "created_at",
    "sentiment",
    "emotion",
    "like_count",
)


def _table(df: DataFrame, item_col: str, value_col: str) -> DataFrame:
    return (
        df.orderBy(F.desc(value_col), item_col)
        .limit(TABLE_ROWS)
        .select(item_col, F.lit(""), value_col)
    )


def _build_hourly_chart(star: Star) -> DataFrame:
    return (
        star["tweets"]
        .groupBy(F.expr("left(string(created_at), 13)"), "emotion")
        .count()
    )


def _build_user_stats_chart(star: Star) -> DataFrame:
    return compute_profile_means(star["tweets"], star["users"]).select(
        "sentiment", F.lit(""), "mean_followers_count"
    )


def _build_top_users_chart(star: Star) -> DataFrame:
    authors = semi_join(
        get_current_profiles(star["users"]), star["tweets"], ["user_id"]
    )
    return _table(authors, "user_id", "followers_count")


def _build_top_posts_chart(star: Star) -> DataFrame:
    return _table(
        star["tweets"].groupBy("tweet_id").agg(F.max("like_count").alias("likes")),
        "tweet_id",
        "likes",
    )


def _build_interactions_chart(star: Star) -> DataFrame:
    pairs = get_most_liked_pairs(
        get_interactions_with_likes(star["tweets"], star["mentions"]), GRAPH_EDGES
    )
    return pairs.select("author_id", "mentioned_id", "likes")


# Each chart builder returns its data points as three columns: item, detail and value.
CHARTS: dict[str, Callable[[Star], DataFrame]] = {
    "hourly": _build_hourly_chart,
    "user_stats": _build_user_stats_chart,
    "top_users": _build_top_users_chart,
    "top_posts": _build_top_posts_chart,
    "interactions": _build_interactions_chart,
    "annotations": lambda star: star["annotations"]
    .groupBy("type", "annotation")
    .count(),
    "contexts": lambda star: star["context_annotations"]
    .groupBy("domain", "entity")
    .count(),
}


def compute_panel_points(
    star: Star, charts: Sequence[str], filters: Sequence[Filter]
) -> DataFrame:
    """Return ``chart``, ``item``, ``detail`` and ``value``, filtering posts once per distinct set of filters."""
    if not charts or set(charts) - set(CHARTS):
        raise ValueError(f"Choose charts among {', '.join(CHARTS)}")
    chart_dfs = []
    for group_filters, group in group_charts_by_filters(charts, filters).items():
        tweets = filter_posts(star, group_filters).select(*_CHARTED_COLUMNS)
        filtered_star = restrict_star_to_posts(
            star, materialize(tweets) if group_filters and len(group) > 1 else tweets
        )
        for chart in group:
            df = CHARTS[chart](filtered_star).toDF("item", "detail", "value")
            chart_dfs.append(
                df.select(
                    F.lit(chart).alias("chart"),
                    "item",
                    "detail",
                    F.col("value").cast("double"),
                )
            )
    return union_all(chart_dfs)
