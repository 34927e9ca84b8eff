"""The mention graph, with a directed edge from a post's author to each user the post mentions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.operators.joins import skew_join


def interactions(tweets: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return distinct ``tweet_id``, ``author_id`` and ``mentioned_id`` rows, deduplicating before the join."""
    authors = tweets.selectExpr("tweet_id", "user_id AS author_id").distinct()
    mentioned_users = mentions.selectExpr(
        "tweet_id", "user_id AS mentioned_id"
    ).distinct()
    return skew_join(authors, mentioned_users, ["tweet_id"])


def get_interactions_with_likes(tweets: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return interactions with ``likes``, the maximum like count across all loaded records of the post."""
    likes = tweets.groupBy("tweet_id").agg(
        F.max("like_count").cast("long").alias("likes")
    )
    return skew_join(interactions(tweets, mentions), likes, ["tweet_id"])


def to_edges(interactions_df: DataFrame) -> DataFrame:
    """Convert interactions to ``src`` and ``dst`` edges, excluding self-mentions."""
    return interactions_df.withColumnsRenamed(
        {"author_id": "src", "mentioned_id": "dst"}
    ).filter("src <> dst")


def get_most_liked_pairs(interactions_df: DataFrame, limit: int) -> DataFrame:
    pairs = interactions_df.groupBy("author_id", "mentioned_id").agg(
        F.count("*").alias("posts"), F.sum("likes").alias("likes")
    )
    order = [F.desc("likes"), "author_id", "mentioned_id"]
    return (
        pairs.orderBy(*order)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")
    )


def compute_node_metrics(interactions_df: DataFrame) -> DataFrame:
    """Compute each user's in-degree, out-degree and total likes on posts where they mention or are mentioned.

    Each metric sums distinct rows per user: 1 for each adjacent user, or the like count for each post. Stacking
    all four metrics deduplicates them in a single shuffle.
    """
    metric_rows = interactions_df.selectExpr("""stack(4,
            author_id,    'out_degree',         mentioned_id, 1L,
            mentioned_id, 'in_degree',          author_id,    1L,
            author_id,    'likes_as_author',    tweet_id,     likes,
            mentioned_id, 'likes_as_mentioned', tweet_id,     likes
        ) AS (user_id, measure, subject, worth)""")
    totals = (
        F.sum(F.when(F.col("measure") == measure, F.col("worth")).otherwise(0)).alias(
            measure
        )
        for measure in (
            "out_degree",
            "in_degree",
            "likes_as_author",
            "likes_as_mentioned",
        )
    )
    return metric_rows.distinct().groupBy("user_id").agg(*totals)
