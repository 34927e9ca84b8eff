"""Exact co-occurrence counts for item pairs that share at least two baskets, without shuffling a row per pair.

Most pairs occur once, so map-side aggregation saves little. Instead, each item is shuffled with its partner list:
the items that sort after it in a basket. The receiving task generates and counts the pairs and drops singletons.
Identical small baskets are merged, and large baskets are split into blocks.

An item is deferred (excluded from the partner lists) if its largest basket is bigger than all its others combined.
Any repeated pair must also occur in one of those other baskets, so it is counted there and the largest basket is
added by lookup. This avoids needlessly enumerating the pairs of a huge basket while keeping the counts exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import skew_join
from postloom.operators.lineage import materialize, materialize_with_metrics
from postloom.operators.partitions import (
    default_partition_count,
    partition_count_for_rows,
)
from postloom.operators.ranking import max_row_per_key

MAX_SMALL_BASKET_SIZE = 64


def count_repeated_pairs(
    members: DataFrame, max_small_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Count the shared ``baskets`` (at least two) per pair ``item_a < item_b`` in distinct ``(basket, item)`` rows."""
    spark, size = members.sparkSession, F.col("size")
    basket_sizes, metrics = materialize_with_metrics(
        members.groupBy("basket").agg(F.count("*").alias("size")),
        members=F.zeroifnull(F.sum(size)),
        pairs=F.zeroifnull(F.sum(size * F.least(size, F.lit(max_small_size)) / 2)),
        large=F.count_if(size > max_small_size),
    )
    num_partitions = partition_count_for_rows(spark, metrics["pairs"])
    # Null join keys never match, so items in a null basket are never deferred.
    joinable = F.every(F.col("basket").isNotNull()).alias("joinable")
    item_counts = materialize(
        members.groupBy("item").agg(F.count("*").alias("baskets"), joinable)
    )
    hot_items = item_counts.filter(
        F.col("baskets") * num_partitions > metrics["members"]
    ).select("item")
    if not metrics["large"]:
        return _count_pairs(
            _small_basket_partner_lists(members, num_partitions),
            hot_items,
            num_partitions,
        )

    large_baskets = materialize(basket_sizes.filter(size > max_small_size))
    large_members = materialize(skew_join(members, large_baskets, ["basket"]))
    deferred_items = materialize(
        _find_deferred_items(
            large_members, item_counts.filter("joinable"), max_small_size
        )
    )
    small_members = skew_join(members, large_baskets, ["basket"], "left_anti")
    small_remaining, large_remaining = (
        skew_join(df, deferred_items, ["item"], "left_anti")
        for df in (small_members, large_members)
    )
    partner_lists = _small_basket_partner_lists(
        small_remaining, num_partitions
    ).unionByName(
        _blocked_partner_lists(large_remaining, max_small_size, num_partitions)
    )
    deferred_pairs = _count_deferred_pairs(
        deferred_items, members, large_members, max_small_size
    )
    return _count_pairs(partner_lists, hot_items, num_partitions).unionByName(
        deferred_pairs
    )


def _count_pairs(
    partner_lists: DataFrame, hot_items: DataFrame, num_partitions: int
) -> DataFrame:
    """Count repeated pairs from rows of ``item_a``, its ``partners`` and the number of ``baskets`` represented.

    ``hot_items`` have too many partner lists for one task, so their pairs are aggregated map-side instead of
    being repartitioned by item. There are fewer hot items than partitions.
    """
    hot_items = F.broadcast(hot_items.toDF("item_a"))
    non_hot_lists = partner_lists.join(hot_items, "item_a", "left_anti").repartition(
        num_partitions, "item_a"
    )
    return (
        _sum_pair_counts(non_hot_lists)
        .unionByName(
            _sum_pair_counts(partner_lists.join(hot_items, "item_a", "left_semi"))
        )
        .filter("baskets >= 2")
    )


def _sum_pair_counts(partner_lists: DataFrame) -> DataFrame:
    pairs = partner_lists.select(
        "item_a", F.explode("partners").alias("item_b"), "baskets"
    )
    return pairs.groupBy("item_a", "item_b").agg(F.sum("baskets").alias("baskets"))


def _small_basket_partner_lists(members: DataFrame, num_partitions: int) -> DataFrame:
    baskets = members.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    itemset_counts = (
        baskets.filter(F.size("items") > 1)
        .groupBy("items")
        .agg(F.count("*").alias("baskets"))
    )
    exploded = itemset_counts.repartition(num_partitions).select(
        "*", F.posexplode("items").alias("at", "item_a")
    )
    later_items = F.slice("items", F.col("at") + 2, F.size("items"))
    return exploded.filter(F.col("at") + 1 < F.size("items")).select(
        "item_a", later_items.alias("partners"), "baskets"
    )


def _blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each ``basket`` into a number of ``blocks`` and collect the ``items`` of each ``block``."""
    block_counts = members.groupBy("basket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    assigned = skew_join(members, block_counts, ["basket"]).withColumn(
        "block", F.pmod(F.xxhash64("item"), "blocks")
    )
    return assigned.groupBy("basket", "blocks", "block").agg(
        F.collect_list("item").alias("items")
    )


def _blocked_partner_lists(
    members: DataFrame, block_size: int, num_partitions: int
) -> DataFrame:
    """Build partner lists per pair of blocks, so that no single task generates all of a basket's pairs."""
    other_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated = _blocks(members, block_size).select(
        "basket", "items", "block", other_block
    )
    join_keys = ["basket", "a", "b"]
    left = replicated.toDF("basket", "items", "a", "b").repartition(
        num_partitions, *join_keys
    )
    right = replicated.toDF("basket", "others", "b", "a").repartition(
        num_partitions, *join_keys
    )
    joined = (
        left.hint("merge")
        .join(right, join_keys)
        .select(F.explode("items").alias("item_a"), "others")
    )
    partners = F.filter("others", lambda item: item > F.col("item_a"))
    return joined.select(
        "item_a", partners.alias("partners"), F.lit(1).alias("baskets")
    )


def _find_deferred_items(
    large_members: DataFrame, item_counts: DataFrame, max_small_size: int
) -> DataFrame:
    """Return each ``item`` whose ``largest`` basket is guaranteed to be bigger than all its others combined."""
    largest = max_row_per_key(large_members, ["item"], ["size", "basket"])
    excess = large_members.groupBy("item").agg(
        F.sum(F.col("size") - max_small_size).alias("excess")
    )
    max_other_members = (
        F.col("baskets") * max_small_size + F.col("excess") - F.col("size")
    )
    deferred_items = (
        largest.join(excess, "item")
        .join(item_counts, "item")
        .filter(F.col("size") > max_other_members)
    )
    return deferred_items.select("item", F.col("basket").alias("largest"))


def _count_deferred_pairs(
    deferred_items: DataFrame,
    members: DataFrame,
    large_members: DataFrame,
    block_size: int,
) -> DataFrame:
    """Count repeated pairs for deferred items by enumerating their other baskets and looking up the largest."""
    other_baskets = materialize(
        skew_join(members, deferred_items, ["item"]).filter("NOT basket <=> largest")
    )
    blocks = _blocks(
        materialize(skew_join(members, other_baskets, ["basket"], "left_semi")),
        block_size,
    )
    partner_lists = skew_join(other_baskets, blocks, ["basket"]).repartition(
        default_partition_count(members.sparkSession), "item"
    )
    candidate_pairs = partner_lists.select(
        "item", "largest", F.explode("items").alias("partner")
    ).filter("item <> partner")
    membership_lookup = large_members.selectExpr(
        "basket AS largest", "item AS partner", "1 AS held"
    )
    counts = skew_join(
        candidate_pairs.groupBy("item", "largest", "partner").count(),
        membership_lookup,
        ["largest", "partner"],
        "left",
    )
    pairs = counts.selectExpr(
        "least(item, partner) AS item_a",
        "greatest(item, partner) AS item_b",
        "count + zeroifnull(held) AS baskets",
    )
    return pairs.filter("baskets >= 2").distinct()
