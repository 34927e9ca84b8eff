"""Sentiment trends. Windows run over per-period aggregates, so they scale with the time range, not post volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.sentiment import (
    NEGATIVE,
    net_sentiment,
    post_counts,
    sentiment_score,
)
from postloom.functions.times import (
    HOURS_PER_WEEK,
    from_epoch_hour,
    to_epoch_hour,
    week_start,
)
from postloom.operators.joins import skew_join


def compute_hourly_totals(tweets: DataFrame) -> DataFrame:
    """Return ``records``, ``negative_records`` and total ``score`` per search and non-empty epoch ``hour``."""
    return tweets.groupBy(
        "search_query", to_epoch_hour(F.col("created_at")).alias("hour")
    ).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("sentiment") == NEGATIVE).alias("negative_records"),
        F.sum(sentiment_score()).alias("score"),
    )


def compute_rolling_sentiment(tweets: DataFrame, window_hours: int) -> DataFrame:
    """Compute the mean record score over a trailing window per search and hour, including hours with no records."""
    search_window = Window.partitionBy("search_query").orderBy("hour")
    hour = F.col("hour")
    gap_filled = (
        compute_hourly_totals(tweets)
        .withColumn(
            "silent_until", F.coalesce(F.lead(hour).over(search_window) - 1, hour)
        )
        .withColumn("each", F.explode(F.sequence(hour, "silent_until")))
        .selectExpr(
            "search_query",
            "each AS hour",
            "if(each = hour, records, 0) AS records",
            "if(each = hour, score, 0) AS score",
        )
    )
    rolling_window = search_window.rowsBetween(1 - window_hours, 0)
    return gap_filled.select(
        "search_query",
        from_epoch_hour(hour).alias("hour_start"),
        "records",
        F.sum("records").over(rolling_window).alias("window_records"),
        F.try_divide(
            F.sum("score").over(rolling_window), F.sum("records").over(rolling_window)
        ).alias("mean_score"),
    )


def detect_negative_spikes(
    tweets: DataFrame, min_negative: int, factor: int
) -> DataFrame:
    """Return hours whose share of negative records is at least ``factor`` times that of the previous seven days."""
    baseline_window = (
        Window.partitionBy("search_query")
        .orderBy("hour")
        .rangeBetween(-HOURS_PER_WEEK, -1)
    )
    with_baseline = compute_hourly_totals(tweets).select(
        "search_query",
        from_epoch_hour(F.col("hour")).alias("hour_start"),
        "records",
        "negative_records",
        F.sum("records").over(baseline_window).alias("prior_records"),
        F.sum("negative_records").over(baseline_window).alias("prior_negative"),
    )
    # Cross-multiply the ratios as decimals to avoid overflow and rounding errors on ties.
    scaled_share = F.col("negative_records").cast("decimal(18)") * F.col(
        "prior_records"
    )
    scaled_threshold = (F.col("prior_negative") * factor).cast("decimal(18)") * F.col(
        "records"
    )
    return with_baseline.filter(
        (F.col("negative_records") >= min_negative) & (scaled_share >= scaled_threshold)
    )


def compute_share_of_voice(tweets: DataFrame) -> DataFrame:
    """Compute each search's daily post count, exclusive post count and share of the day's distinct posts."""
    matches = tweets.select(
        F.col("created_at").cast("date").alias("day"), "tweet_id", "search_query"
    ).distinct()
    post_window = Window.partitionBy("day", "tweet_id")
    # Credit each post to its first search in sort order, so the credits sum to the day's distinct post count.
    flagged = matches.withColumns(
        {
            "exclusive": F.count("*").over(post_window) == 1,
            "credited": F.min("search_query").over(post_window)
            == F.col("search_query"),
        }
    )
    daily = flagged.groupBy("day", "search_query").agg(
        F.count("*").alias("posts"),
        F.count_if("exclusive").alias("exclusive_posts"),
        F.count_if("credited").alias("credits"),
    )
    return daily.withColumn(
        "share", F.col("posts") / F.sum("credits").over(Window.partitionBy("day"))
    ).drop("credits")


def compute_weekly_entity_sentiment(
    tweets: DataFrame, annotations: DataFrame
) -> DataFrame:
    """Compute post count and net sentiment per entity and week, along with the previous week's net sentiment."""
    sentiments = tweets.select(
        "tweet_id", week_start(F.col("created_at")).alias("week_start"), "sentiment"
    ).distinct()
    weekly = (
        skew_join(annotations.distinct(), sentiments, ["tweet_id"])
        .groupBy("type", "annotation", "week_start")
        .agg(*post_counts())
        .withColumn("net_sentiment", net_sentiment())
        .drop("positive_posts", "negative_posts")
    )
    prior_week_window = (
        Window.partitionBy("type", "annotation")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly.withColumn(
        "previous_net_sentiment", F.max("net_sentiment").over(prior_week_window)
    )
