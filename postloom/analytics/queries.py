"""Analytics jobs over the warehouse tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.analytics import estimates, hashtags, opinions, trends
from postloom.functions.times import HOURS_PER_DAY
from postloom.sources.folders import resolve_output_folder
from postloom.sources.inputs import read_table
from postloom.sources.snapshots import publish_snapshot


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post counts, distinct authors and net sentiment for each hashtag."""
    tweets = read_table(spark, data_dir, "wh_tweets")
    return hashtags.aggregate_sentiment_by_tag(
        tweets, read_table(spark, data_dir, "wh_hashtags")
    )


def trending_hashtags(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return each day's top hashtags by lift over the previous seven days."""
    tweets = read_table(spark, data_dir, "wh_tweets")
    return hashtags.rank_trending_tags(
        tweets, read_table(spark, data_dir, "wh_hashtags"), limit
    )


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag pairs that co-occur in at least two posts, with their Jaccard similarity."""
    return hashtags.pairs(read_table(spark, data_dir, "wh_hashtags"))


def entity_sentiment_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly net sentiment for each annotated person, place, product or organisation."""
    tweets = read_table(spark, data_dir, "wh_tweets")
    return trends.compute_weekly_entity_sentiment(
        tweets, read_table(spark, data_dir, "wh_annotations")
    )


def search_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each search's daily share of voice, accounting for posts that match multiple searches."""
    return trends.compute_share_of_voice(read_table(spark, data_dir, "wh_tweets"))


def rolling_sentiment(
    spark: SparkSession, data_dir: str, *, window_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Compute a gap-filled hourly rolling mean of sentiment per search, over 24 hours by default."""
    return trends.compute_rolling_sentiment(
        read_table(spark, data_dir, "wh_tweets"), window_hours
    )


def negative_spikes(
    spark: SparkSession, data_dir: str, *, min_negative: int = 3, factor: int = 2
) -> DataFrame:
    """Detect hours in which a search's share of negative records spikes relative to the previous seven days."""
    return trends.detect_negative_spikes(
        read_table(spark, data_dir, "wh_tweets"), min_negative, factor
    )


def sentiment_terms(
    spark: SparkSession,
    data_dir: str,
    *,
    language: str = "en",
    min_documents: int = 5,
    limit: int = 30
) -> DataFrame:
    """Return the most distinctive terms for each sentiment."""
    tweets = read_table(spark, data_dir, "wh_tweets").filter(
        F.col("language") == language
    )
    return opinions.find_distinctive_terms(tweets, min_documents, limit)


def user_sentiment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment transitions between each author's consecutive posts, per search."""
    return opinions.compute_sentiment_transitions(
        read_table(spark, data_dir, "wh_tweets")
    )


def approx_distinct_authors(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write daily author sketches per search and use them to estimate daily, weekly and overall distinct authors."""
    daily_sketches = estimates.daily_audiences(read_table(spark, data_dir, "wh_tweets"))
    published_sketches, _ = publish_snapshot(
        daily_sketches, resolve_output_folder(spark, "daily_audiences", out_dir)
    )
    return estimates.estimate_audience_by_period(published_sketches)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of authors shared by each pair of searches."""
    return estimates.estimate_audience_overlap(read_table(spark, data_dir, "wh_tweets"))


def approx_like_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate like-count percentiles per search and sentiment, since viral posts skew the mean."""
    return estimates.estimate_like_quantiles(
        read_table(spark, data_dir, "wh_tweets"), percents
    )


def approx_heavy_hashtags(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter hashtags without keeping exact counts for the long tail."""
    return estimates.find_frequent_tags(
        read_table(spark, data_dir, "wh_hashtags"), min_share
    )
