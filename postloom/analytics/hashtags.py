"""Hashtag sentiment, trends and co-occurrence. Tags are compared case-insensitively."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.sentiment import net_sentiment, post_counts
from postloom.operators.cooccurrence import count_repeated_pairs
from postloom.operators.joins import skew_join
from postloom.operators.lineage import materialize
from postloom.operators.ranking import top_n_per_group

BASELINE_DAYS = 7


def get_distinct_post_tags(hashtags: DataFrame) -> DataFrame:
    """Return distinct ``(tweet_id, tag)`` pairs, with tags lowercased and empty tags removed."""
    return (
        hashtags.filter("tag <> ''")
        .select("tweet_id", F.lower("tag").alias("tag"))
        .distinct()
    )


def aggregate_sentiment_by_tag(tweets: DataFrame, hashtags: DataFrame) -> DataFrame:
    post_sentiments = tweets.select("tweet_id", "user_id", "sentiment").distinct()
    return (
        skew_join(get_distinct_post_tags(hashtags), post_sentiments, ["tweet_id"])
        .groupBy("tag")
        .agg(*post_counts(), F.count_distinct("user_id").alias("authors"))
        .select(
            "tag",
            "posts",
            "authors",
            "positive_posts",
            "negative_posts",
            net_sentiment().alias("net_sentiment"),
        )
    )


def rank_trending_tags(tweets: DataFrame, hashtags: DataFrame, limit: int) -> DataFrame:
    """Return each day's top tags by lift: post count / (1 + mean daily post count over the previous seven days)."""
    post_dates = tweets.groupBy("tweet_id").agg(
        F.min("created_at").cast("date").alias("day")
    )
    dated_tags = skew_join(get_distinct_post_tags(hashtags), post_dates, ["tweet_id"])
    daily_counts = dated_tags.groupBy("day", "tag").agg(F.count("*").alias("posts"))
    baseline_window = (
        Window.partitionBy("tag")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    with_lift = daily_counts.withColumn(
        "prior_posts", F.zeroifnull(F.sum("posts").over(baseline_window))
    ).withColumn(
        "lift", BASELINE_DAYS * F.col("posts") / (BASELINE_DAYS + F.col("prior_posts"))
    )
    return top_n_per_group(
        with_lift, ["day"], [F.desc("lift"), F.desc("posts"), "tag"], limit
    )


def pairs(hashtags: DataFrame) -> DataFrame:
    """Return tag pairs that co-occur in at least two posts, with the Jaccard similarity of their post sets."""
    post_tags = materialize(get_distinct_post_tags(hashtags))
    tag_counts = post_tags.groupBy("tag").count()
    pair_counts = count_repeated_pairs(post_tags.toDF("basket", "item")).toDF(
        "tag_a", "tag_b", "posts"
    )
    for side in "ab":
        pair_counts = skew_join(
            pair_counts,
            tag_counts.toDF(f"tag_{side}", f"posts_{side}"),
            [f"tag_{side}"],
        )
    return pair_counts.selectExpr(
        "tag_a",
        "tag_b",
        "posts",
        "posts_a",
        "posts_b",
        "posts / (posts_a + posts_b - posts) AS jaccard",
    )
