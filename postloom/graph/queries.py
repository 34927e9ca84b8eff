"""Graph jobs over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.cleaning import dataset
from postloom.dashboard.filters import FilterSettings, filter_star_for_chart
from postloom.graph import mentions
from postloom.graph.grouping import connected_components, label_propagation
from postloom.graph.pagerank import pagerank
from postloom.graph.paths import find_nearest_seed, find_tree_roots
from postloom.operators.joins import semi_join, with_group_size
from postloom.operators.lineage import materialize
from postloom.sources.inputs import read_star, read_table


def top_interactions(
    spark: SparkSession, data_dir: str, *, limit: int = 50, filters: FilterSettings = ()
) -> DataFrame:
    """Return the most liked (author, mentioned user) pairs, which the dashboard draws as edges."""
    star = filter_star_for_chart(
        read_star(spark, data_dir), filters, "top_interactions"
    )
    return mentions.get_most_liked_pairs(
        mentions.get_interactions_with_likes(star["tweets"], star["mentions"]), limit
    )


def interaction_nodes(
    spark: SparkSession, data_dir: str, *, filters: FilterSettings = ()
) -> DataFrame:
    """Return each user in the mention graph with their degrees and likes received as author and as mentioned user."""
    star = filter_star_for_chart(
        read_star(spark, data_dir), filters, "interaction_nodes"
    )
    return mentions.compute_node_metrics(
        mentions.get_interactions_with_likes(star["tweets"], star["mentions"])
    )


def influence_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Score users by PageRank on the mention graph, weighting each mention by its post's likes."""
    edges = mentions.to_edges(
        mentions.get_interactions_with_likes(
            *_read_tweets_and_mentions(spark, data_dir)
        )
    )
    weighted_edges = edges.groupBy("src", "dst").agg(
        F.sum(1 + F.greatest("likes", F.lit(0))).alias("weight")
    )
    return pagerank(weighted_edges, iterations).toDF("user_id", "score")


def interaction_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the mention graph: users linked by any chain of mentions."""
    edges = mentions.to_edges(
        mentions.interactions(*_read_tweets_and_mentions(spark, data_dir))
    )
    return connected_components(edges).toDF("user_id", "component_id", "component_size")


def interaction_communities(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Detect communities of users who mostly mention each other, using label propagation."""
    edges = mentions.to_edges(
        mentions.interactions(*_read_tweets_and_mentions(spark, data_dir))
    ).withColumn("weight", F.lit(1))
    members = label_propagation(edges, iterations).toDF("user_id", "community_id")
    return with_group_size(members, "community_id", "community_size")


def influencer_reach(
    spark: SparkSession, data_dir: str, *, influencers: int = 10
) -> DataFrame:
    """Return each user reachable from the most followed authors, with the nearest one and the distance in hops."""
    edges = mentions.to_edges(
        mentions.interactions(*_read_tweets_and_mentions(spark, data_dir))
    )
    edges = materialize(edges.select("src", "dst").distinct())
    follower_counts = (
        read_table(spark, data_dir, "wh_users")
        .groupBy("user_id")
        .agg(F.max("followers_count"))
    )
    authors = semi_join(follower_counts.toDF("src", "followers"), edges, ["src"])
    seeds = (
        authors.orderBy(F.desc("followers"), "src")
        .limit(influencers)
        .selectExpr("src AS node")
    )
    return find_nearest_seed(edges, seeds).toDF("user_id", "hops", "influencer_id")


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild threads from the export's reply links and return each post's root, depth and thread size.

    All three are null for posts whose reply chain leads into a cycle.
    """
    posts = dataset.flatten(read_table(spark, data_dir, "raw_dataset_rows")).filter(
        "tweet_id IS NOT NULL"
    )
    parents = posts.groupBy("tweet_id").agg(F.min("parent_id")).toDF("node", "parent")
    post_roots = find_tree_roots(parents).selectExpr(
        "node AS tweet_id", "root AS root_id", "int(depth) AS depth"
    )
    return with_group_size(post_roots, "root_id", "thread_size")


def _read_tweets_and_mentions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "wh_tweets"), read_table(
        spark, data_dir, "wh_mentions"
    )
