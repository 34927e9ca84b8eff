from collections import Counter
from itertools import pairwise

import pytest

from postloom.graph import duckdb_sql, queries
from postloom.graph.grouping import connected_components
from postloom.graph.pagerank import pagerank
from postloom.graph.paths import find_nearest_seed, find_tree_roots
from tests import brute_force
from tests.support import assert_same_rows, read_records, rows, run_sql


def read_edges_with_likes(data_dir):
    sql = f"SELECT author_id, mentioned_id, likes FROM {duckdb_sql.INTERACTIONS} WHERE author_id <> mentioned_id"
    return rows(run_sql(data_dir, sql))


def read_edges(data_dir):
    return [edge[:2] for edge in read_edges_with_likes(data_dir)]


def make_path_graph(num_nodes):
    return list(pairwise(f"{i:04d}" for i in range(num_nodes)))


def expected_ranks(data_dir):
    weights = Counter()
    for author, mentioned, likes in read_edges_with_likes(data_dir):
        weights[author, mentioned] += 1 + max(likes, 0)
    return brute_force.pagerank(weights, 20).items()


def expected_components(data_dir):
    return brute_force.with_group_sizes(brute_force.components(read_edges(data_dir)))


def expected_communities(data_dir):
    return brute_force.with_group_sizes(
        brute_force.detect_communities(read_edges(data_dir), 10)
    )


def expected_reach(data_dir):
    edges = read_edges(data_dir)
    by_followers = sorted(
        (-user["followers_count"], user["user_id"])
        for user in read_records(data_dir, "wh_users")
    )
    authors = {author for author, _ in edges}
    seeds = [
        user
        for user in dict.fromkeys(user for _, user in by_followers)
        if user in authors
    ][:10]
    return [
        (user, *nearest)
        for user, nearest in brute_force.find_nearest_seeds(edges, seeds).items()
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (queries.influence_rank, expected_ranks),
        (queries.interaction_components, expected_components),
        (queries.interaction_communities, expected_communities),
        (queries.influencer_reach, expected_reach),
    ],
)
def test_job_matches_brute_force(on_all_data, job, expected):
    on_all_data(
        lambda spark, data_dir: assert_same_rows(
            job(spark, data_dir), expected(data_dir)
        )
    )


def test_pagerank_without_dangling_nodes(spark):
    weights = {("a", "b"): 3, ("a", "c"): 1, ("b", "a"): 1, ("c", "b"): 2}
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()], ["src", "dst", "weight"]
    )
    assert_same_rows(pagerank(edges_df, 3), brute_force.pagerank(weights, 3).items())


def test_connected_components_handles_long_path_and_isolated_pairs(spark):
    edges = [*make_path_graph(500), ("x", "y"), ("y", "x"), ("p", "")]
    expected = brute_force.with_group_sizes(brute_force.components(edges))
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, ["src", "dst"])), expected
    )


def test_find_nearest_seed_handles_long_paths_and_cycles(spark):
    edges = [*make_path_graph(46), ("0045", "0001"), ("z", "0000"), ("y", "0001")]
    seeds_df = spark.createDataFrame([("0000",), ("y",)], ["node"])
    expected = [
        (node, *nearest)
        for node, nearest in brute_force.find_nearest_seeds(
            edges, ["0000", "y"]
        ).items()
    ]
    assert_same_rows(
        find_nearest_seed(spark.createDataFrame(edges, ["src", "dst"]), seeds_df),
        expected,
    )


def test_find_tree_roots_handles_deep_thread_and_cycles(spark):
    thread_edges = [
        ("0000", "deleted"),
        *((child, parent) for parent, child in make_path_graph(1100)),
    ]
    cyclic_edges = [("self", "self"), ("a", "b"), ("b", "c"), ("c", "a"), ("into", "a")]
    result = find_tree_roots(
        spark.createDataFrame(thread_edges + cyclic_edges, ["node", "parent"])
    )
    expected = [(node, "0000", int(node)) for node, _ in thread_edges] + [
        (node, None, None) for node, _ in cyclic_edges
    ]
    assert_same_rows(result, expected)
