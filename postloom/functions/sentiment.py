"""Metrics derived from the stored ``sentiment`` label."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE, NEUTRAL, NEGATIVE = SENTIMENTS = ("positive", "neutral", "negative")


def sentiment_score() -> Column:
    """Return +1 for positive sentiment, -1 for negative and 0 for any other label."""
    label = F.col("sentiment")
    return F.when(label == POSITIVE, 1).when(label == NEGATIVE, -1).otherwise(0)


def dominant_label(count_column: str) -> Column:
    """Return an aggregate selecting the ``sentiment`` with the highest count. Ties resolve to the smallest label."""
    return F.min_by("sentiment", F.struct(-F.col(count_column), "sentiment")).alias(
        "sentiment"
    )


def post_counts() -> list[Column]:
    """Return distinct-count aggregates for ``posts``, ``positive_posts`` and ``negative_posts``.

    Using FILTER lets all three share one distinct aggregation instead of tripling the rows.
    """
    return [
        F.count_distinct("tweet_id").alias("posts"),
        F.expr(
            f"count(DISTINCT tweet_id) FILTER (WHERE sentiment = '{POSITIVE}')"
        ).alias("positive_posts"),
        F.expr(
            f"count(DISTINCT tweet_id) FILTER (WHERE sentiment = '{NEGATIVE}')"
        ).alias("negative_posts"),
    ]


def net_sentiment() -> Column:
    """Compute (positive - negative) / total posts from the :func:`post_counts` columns."""
    return (F.col("positive_posts") - F.col("negative_posts")) / F.col("posts")
