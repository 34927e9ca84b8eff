import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from postloom.functions.text import lower_for_matching, words
from postloom.operators.actions import run_concurrently
from postloom.operators.bounded import broadcast_if_small, collect_bounded
from postloom.operators.cooccurrence import count_repeated_pairs
from postloom.operators.joins import skew_join
from postloom.operators.partitions import repartition_evenly
from postloom.operators.ranking import top_n_per_group
from postloom.operators.sequences import pair_with_previous_row
from tests.support import assert_same_rows, executed_plan, rows, run_with_disk_io


@pytest.fixture
def cluster(spark):
    """Return a session that plans small tables like large ones, with no auto-broadcast and low skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_when_plain_join_does_not(cluster, how):
    facts = cluster.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup = cluster.range(90_000).groupBy((F.col("id") % 1000).alias("key")).count()
    plain_join_df = facts.join(lookup, ["key"], how)
    skew_join_df = skew_join(facts, lookup, ["key"], how)
    assert "skew=true" in executed_plan(
        skew_join_df
    ) and "skew=true" not in executed_plan(plain_join_df)
    assert rows(skew_join_df) == rows(plain_join_df)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_rows = top_n_per_group(
        spark.range(1000).withColumn("group", F.col("id") % 2),
        ["group"],
        [F.desc("id")],
        1,
    )
    assert rows(top_rows) == [(0, 1, 998), (1, 1, 999)]
    assert "row_number(), 1, Partial" in executed_plan(top_rows)


def test_broadcast_and_collect_respect_row_limit(cluster):
    numbers = cluster.range(10)
    assert "Broadcast" in executed_plan(
        numbers.join(broadcast_if_small(numbers, 10), "id")
    )
    assert "Broadcast" not in executed_plan(
        numbers.join(broadcast_if_small(numbers, 9), "id")
    )
    with pytest.raises(ValueError, match="at most 9 numbers"):
        collect_bounded(numbers, 9, "numbers")


@pytest.mark.parametrize("small_basket", [1, 4, 100])
def test_pair_counts_are_independent_of_small_basket_threshold(spark, small_basket):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 3, 6, 6, 30])) for _ in range(40)
    ]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    result = count_repeated_pairs(
        spark.createDataFrame(basket_items, ["basket", "item"]), small_basket
    )
    assert_same_rows(
        result, [(*pair, count) for pair, count in counts.items() if count >= 2]
    )


def test_large_basket_is_counted_without_enumerating_its_pairs(spark):
    large_basket = spark.range(300_000).select(
        F.lit(-1).cast("long").alias("basket"), F.col("id").alias("item")
    )
    small_baskets = spark.range(300_000).selectExpr("id div 2", "id")
    result = count_repeated_pairs(large_basket.union(small_baskets))
    assert rows(
        result.groupBy("baskets", F.col("item_b") - F.col("item_a")).count()
    ) == [(2, 1, 150_000)]


def test_pair_counts_are_exact_with_hot_items_and_a_dominant_basket(cluster):
    baskets = {basket_id: [7, 20 + basket_id % 9] for basket_id in range(200)}
    baskets |= {
        200: range(100),
        201: range(40, 52),
        202: [60, 61, 150],
        203: [60, 150],
        204: [7, 70],
        None: [80, 81],
    }
    basket_items = [
        (basket_id, item) for basket_id, items in baskets.items() for item in items
    ]
    counts = Counter(
        pair for items in baskets.values() for pair in combinations(items, 2)
    )
    result = count_repeated_pairs(
        cluster.createDataFrame(basket_items, "basket long, item long"), 4
    )
    assert_same_rows(
        result, [(*pair, count) for pair, count in counts.items() if count >= 2]
    )


def test_pair_counting_disk_io_is_under_eight_bytes_per_pair(spark):
    rng = random.Random(5)
    baskets = [
        sorted(rng.sample(range(5000), size)) for size in [40] * 1000 + [200] * 20
    ]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    df = spark.createDataFrame(basket_items, "basket long, item int")
    result, disk_io_bytes = run_with_disk_io(
        spark, lambda: count_repeated_pairs(df).toArrow()
    )
    assert_same_rows(
        result, [(*pair, count) for pair, count in counts.items() if count >= 2]
    )
    assert 0 < disk_io_bytes / counts.total() < 8


@pytest.mark.parametrize("slices", [1, 7, 500])
def test_previous_row_is_found_across_range_boundaries(spark, slices):
    sequences = {"hot": range(200), "one": [5], "two": [3, 9]}
    df = spark.createDataFrame(
        [(key, time) for key, times in sequences.items() for time in times],
        ["key", "at"],
    )
    result = pair_with_previous_row(df, ["key"], ["at"], slices).select(
        "key", "previous.at", "at"
    )
    assert_same_rows(
        result,
        [(key, *pair) for key, times in sequences.items() for pair in pairwise(times)],
    )


def test_repartition_evenly_distributes_small_input_across_all_cores(spark):
    partition_ids = (
        repartition_evenly(spark.range(500).selectExpr("string(id)").distinct())
        .select(F.spark_partition_id())
        .distinct()
    )
    assert partition_ids.count() >= spark.sparkContext.defaultParallelism


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda divisor: results.append(12 // divisor), range(13)
        )
    assert len(results) == 12


def test_tokenization_matches_only_ascii_letters(spark):
    non_ascii = "".join(
        chr(code_point)
        for code_point in range(128, 0x20000)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    texts = spark.createDataFrame([(f"It's{non_ascii}A1",)], ["text"])
    assert rows(texts.select(words(F.col("text")))) == [(["it", "s", "a"],)]
    assert (
        texts.filter(
            F.length(lower_for_matching(F.col("text"))) == F.length("text")
        ).count()
        == 1
    )
