"""The user view: author sentiment, profile statistics, and top authors and posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.cleaning.profiles import get_latest_profiles
from postloom.functions.sentiment import dominant_label
from postloom.operators.bounded import broadcast_if_small
from postloom.operators.ranking import max_row_per_key, top_n_per_group
from postloom.sources.schemas import ENGAGEMENT_COUNTS, USER_COUNTS


def get_current_profiles(users: DataFrame) -> DataFrame:
    """Return ``user_id``, ``username`` and the four profile counts from each user's latest snapshot."""
    return get_latest_profiles(users.select("user_id", "username", *USER_COUNTS))


def dominant_sentiment(tweets: DataFrame) -> DataFrame:
    """Return each author's most frequent sentiment, breaking ties alphabetically."""
    sentiment_counts = tweets.groupBy("user_id", "sentiment").count()
    authors = sentiment_counts.groupBy("user_id").agg(
        dominant_label("count"),
        F.max("count").alias("sentiment_records"),
        F.sum("count").alias("records"),
    )
    return authors.withColumn("share", F.col("sentiment_records") / F.col("records"))


def compute_profile_means(tweets: DataFrame, users: DataFrame) -> DataFrame:
    """Average the authors' profile counts by dominant sentiment. Both sides of the join have one row per user."""
    authors = dominant_sentiment(tweets).join(get_current_profiles(users), "user_id")
    return authors.groupBy("sentiment").agg(
        F.count("*").alias("users"),
        *(F.avg(name).alias(f"mean_{name}") for name in USER_COUNTS),
    )


def get_top_authors(tweets: DataFrame, users: DataFrame, limit: int) -> DataFrame:
    """Return the most followed authors per search. Posts and likes are aggregated only for those authors."""
    author_keys = ["search_query", "user_id"]
    candidates = (
        tweets.select(*author_keys)
        .distinct()
        .join(get_current_profiles(users), "user_id")
    )
    top_n = top_n_per_group(
        candidates, ["search_query"], [F.desc("followers_count"), "user_id"], limit
    )
    posts = (
        tweets.join(broadcast_if_small(top_n), author_keys)
        .groupBy(*top_n.columns, "tweet_id")
        .agg(F.max("like_count").alias("likes"))
    )
    return posts.groupBy(*top_n.columns).agg(
        F.count("*").alias("posts"), F.sum("likes").alias("likes")
    )


def top_posts(tweets: DataFrame, limit: int) -> DataFrame:
    """Return the most liked posts per search. Ranking uses counts alone, so only the top posts' text is shuffled."""
    post_keys = ["search_query", "tweet_id"]
    counts = max_row_per_key(
        tweets.select(*post_keys, "like_count", "retweet_count"), post_keys
    )
    top_n = top_n_per_group(
        counts,
        ["search_query"],
        [F.desc("like_count"), F.desc("retweet_count"), "tweet_id"],
        limit,
    )
    records = tweets.join(
        broadcast_if_small(top_n.select(*post_keys, "rank")), post_keys
    )
    details = records.select(
        "search_query",
        "rank",
        "tweet_id",
        "user_id",
        "text",
        "sentiment",
        *ENGAGEMENT_COUNTS,
    )
    return max_row_per_key(details, post_keys, ENGAGEMENT_COUNTS)
