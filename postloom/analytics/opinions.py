"""Distinctive terms per sentiment, and sentiment transitions between an author's posts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.text import words
from postloom.functions.times import seconds_between
from postloom.operators.ranking import min_row_per_key, top_n_per_group
from postloom.operators.sequences import pair_with_previous_row


def find_distinctive_terms(
    tweets: DataFrame, min_documents: int, limit: int
) -> DataFrame:
    """Rank each sentiment's terms by document frequency relative to other sentiments. Duplicate texts count once."""
    term_counts = (
        tweets.select("sentiment", "text")
        .distinct()
        .select(
            "sentiment", F.explode(F.array_distinct(words(F.col("text")))).alias("term")
        )
        .groupBy("sentiment", "term")
        .agg(F.count("*").alias("documents"))
    )
    doc_count = F.col("documents")
    term_ratios = (
        term_counts.withColumn(
            "other_documents",
            F.sum(doc_count).over(Window.partitionBy("term")) - doc_count,
        )
        .filter(doc_count >= min_documents)
        .withColumn("ratio", doc_count / (F.col("other_documents") + 1))
    )
    return top_n_per_group(
        term_ratios,
        ["sentiment"],
        [F.desc("ratio"), F.desc("documents"), "term"],
        limit,
    )


def compute_sentiment_transitions(tweets: DataFrame) -> DataFrame:
    """Count sentiment transitions between each author's consecutive posts per search, with the mean time gap."""
    author_keys = ["search_query", "user_id"]
    posts = min_row_per_key(
        tweets.select(*author_keys, "tweet_id", "created_at", "sentiment"),
        [*author_keys, "tweet_id"],
    )
    transitions = pair_with_previous_row(posts, author_keys, ["created_at", "tweet_id"])
    return transitions.groupBy(
        "search_query",
        F.col("previous.sentiment").alias("from_sentiment"),
        F.col("sentiment").alias("to_sentiment"),
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("user_id").alias("authors"),
        F.avg(seconds_between(F.col("previous.created_at"), F.col("created_at"))).alias(
            "mean_gap_seconds"
        ),
    )
