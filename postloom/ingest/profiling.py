"""Profile the wide export: field completeness, popular terms and keyword subsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.names import quoted
from postloom.functions.text import words
from postloom.operators.bounded import broadcast_if_small
from postloom.operators.joins import skew_join
from postloom.operators.lineage import materialize
from postloom.operators.partitions import repartition_evenly
from postloom.operators.ranking import top_n_per_group
from postloom.sources.schemas import PAYLOAD


def profile_fields(raw_rows: DataFrame) -> DataFrame:
    """Compute non-null, empty-string and exact distinct counts per collection and payload field.

    Fields are unpivoted and counted per value first. That takes one scan and two small shuffles, whereas
    a distinct count per column would duplicate every row once per column.
    """
    field_names = raw_rows.schema[PAYLOAD].dataType.names
    string_casts = ", ".join(
        f"CAST({quoted(PAYLOAD, name)} AS STRING)" for name in field_names
    )
    cells = raw_rows.selectExpr(
        "collection_name", f"posexplode(array({string_casts})) AS (at, value)"
    )
    value_counts = (
        cells.filter("value IS NOT NULL")
        .groupBy("collection_name", "at", "value")
        .count()
    )
    field_stats = value_counts.groupBy("collection_name", "at").agg(
        F.sum("count").alias("filled"),
        F.sum(F.when(F.col("value") == "", F.col("count"))).alias("empty_strings"),
        F.count("*").alias("distinct_values"),
    )
    row_counts = raw_rows.groupBy("collection_name").agg(
        F.count("*").alias("row_count")
    )
    return (
        row_counts.select("*", F.posexplode(F.lit(field_names)).alias("at", "field"))
        .join(field_stats, ["collection_name", "at"], "left")
        .fillna(0)
        .select(
            "collection_name",
            "field",
            "row_count",
            "filled",
            "empty_strings",
            "distinct_values",
        )
        .withColumn("density", F.col("filled") / F.col("row_count"))
    )


def find_popular_terms(posts: DataFrame, max_ngram_size: int, limit: int) -> DataFrame:
    """Return the top n-grams by distinct author count for each size up to ``max_ngram_size``.

    Authors are counted for every term. Post counts only break ties, so they are computed just for the top candidates.
    """
    token_exprs = [f"get(tokens, at + {offset})" for offset in range(max_ngram_size)]
    ngram_exprs = ", ".join(
        f"{size}, concat_ws(' ', {', '.join(token_exprs[:size])})"
        for size in range(1, max_ngram_size + 1)
    )
    occurrences = (
        repartition_evenly(
            materialize(posts.select("tweet_id", "user_id", "text").dropna().distinct())
        )
        .withColumn("tokens", words(F.col("text"), digits=True))
        .select("*", F.posexplode_outer("tokens").alias("at", "token"))
        .selectExpr("*", f"stack({max_ngram_size}, {ngram_exprs}) AS (words, term)")
        .filter("at + words <= size(tokens)")
    )
    term_keys = ["words", "term"]
    author_counts = occurrences.groupBy(*term_keys).agg(
        F.count_distinct("user_id").alias("authors")
    )
    rank = F.rank().over(Window.partitionBy("words").orderBy(F.desc("authors")))
    candidates = materialize(
        author_counts.withColumn("place", rank)
        .filter(F.col("place") <= limit)
        .drop("place")
    )
    candidate_occurrences = skew_join(
        occurrences, broadcast_if_small(candidates), term_keys
    )
    term_stats = candidate_occurrences.groupBy(*term_keys, "authors").agg(
        F.count_distinct("tweet_id").alias("posts")
    )
    return top_n_per_group(
        term_stats, ["words"], [F.desc("authors"), F.desc("posts"), "term"], limit
    )


def match_rows_by_keyword(raw_rows: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return each raw row with a ``status_id`` once per keyword found verbatim in its text, as ``search_query``."""
    text = F.col(f"{PAYLOAD}.text")
    matched_keywords = F.filter(
        F.lit(sorted(set(keywords))).cast("array<string>"),
        lambda keyword: text.contains(keyword),
    )
    return raw_rows.filter(f"{PAYLOAD}.status_id IS NOT NULL").withColumn(
        "search_query", F.explode(matched_keywords)
    )


def compute_subset_membership(subsets: DataFrame) -> DataFrame:
    """Count raw ``records`` per keyword and post, along with the number of ``subsets`` that contain the post."""
    grouped = subsets.groupBy(
        "search_query", F.col(f"{PAYLOAD}.status_id").alias("tweet_id")
    )
    record_counts = grouped.agg(F.count("*").alias("records"))
    return record_counts.withColumn(
        "subsets", F.count("*").over(Window.partitionBy("tweet_id"))
    )
