"""The content view: hashtags, links and annotations, as overall counts or denormalized per post."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.dashboard.people import get_current_profiles
from postloom.operators.joins import skew_join, union_all
from postloom.operators.ranking import top_n_per_group
from postloom.sources.inputs import Star

# Maps each array column of a denormalized post to its source child table and column.
_POST_LISTS = {
    "mentioned_ids": ("mentions", "user_id"),
    "tags": ("hashtags", "tag"),
    "links": ("urls", "display_url"),
    "annotations": ("annotations", "annotation"),
    "context_entities": ("context_annotations", "entity"),
}


def word_clouds(hashtags: DataFrame, urls: DataFrame, limit: int) -> DataFrame:
    occurrences = hashtags.selectExpr(
        "'hashtags' AS cloud", "tag AS term", "tweet_id"
    ).union(urls.selectExpr("'links'", "display_url", "tweet_id"))
    term_counts = (
        occurrences.filter("term <> ''")
        .groupBy("cloud", "term")
        .agg(F.count("*").alias("records"), F.count_distinct("tweet_id").alias("posts"))
    )
    return top_n_per_group(term_counts, ["cloud"], [F.desc("records"), "term"], limit)


def build_sunbursts(annotations: DataFrame, contexts: DataFrame) -> DataFrame:
    """Count records per chart (level 0), category (1) and name (2), with each node's share of its parent."""
    all_annotations = annotations.selectExpr(
        "'annotations' AS chart", "type AS category", "annotation AS name"
    ).union(contexts.selectExpr("'contexts'", "domain", "entity"))
    path_cols = ["chart", "category", "name"]
    nodes = (
        all_annotations.groupBy(*path_cols)
        .count()
        .groupingSets([path_cols[:1], path_cols[:2], path_cols], *path_cols)
        .agg(
            (2 - F.grouping("category") - F.grouping("name"))
            .cast("int")
            .alias("level"),
            F.sum("count").alias("records"),
        )
    )
    # Use the node path as the join key. The root is its own parent, which gives it a share of 1.
    parents = nodes.select(
        F.slice(F.array(*path_cols), 1, F.col("level") + 1), "records"
    ).toDF("parent", "whole")
    children = nodes.withColumn(
        "parent", F.slice(F.array(*path_cols), 1, F.greatest("level", F.lit(1)))
    )
    return skew_join(children, parents, ["parent"]).selectExpr(
        "chart", "level", "category", "name", "records", "records / whole AS share"
    )


def denormalize_posts(star: Star) -> DataFrame:
    """Return each post with its author's profile and sorted arrays of distinct child table values.

    The five child tables are unioned and aggregated once, so they need only one join and cause no
    row fan-out.
    """
    children = union_all(
        star[table]
        .filter(F.col(column) != "")
        .select("tweet_id", F.col(column).alias(name))
        for name, (table, column) in _POST_LISTS.items()
    )
    arrays = children.groupBy("tweet_id").agg(
        *(F.sort_array(F.collect_set(name)).alias(name) for name in _POST_LISTS)
    )
    posts = (
        star["tweets"]
        .groupBy("tweet_id", "user_id")
        .agg(F.max("like_count").alias("like_count"))
    )
    posts_with_authors = skew_join(
        posts, get_current_profiles(star["users"]), ["user_id"], "left"
    )
    return skew_join(posts_with_authors, arrays, ["tweet_id"], "left").select(
        *posts.columns,
        "username",
        "followers_count",
        *(F.coalesce(name, F.array()).alias(name) for name in _POST_LISTS),
    )


def with_tags(posts: DataFrame, hashtags: DataFrame) -> DataFrame:
    """Add a ``tags`` column with each post's sorted, distinct hashtags, or an empty array if it has none."""
    tags_by_post = hashtags.groupBy("tweet_id").agg(
        F.sort_array(F.collect_set("tag")).alias("tags")
    )
    posts_with_tags = skew_join(posts, tags_by_post, ["tweet_id"], "left")
    return posts_with_tags.select(
        *posts.columns, F.coalesce("tags", F.array()).alias("tags")
    )
