"""Shortest paths and root lookup on directed graphs of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import skew_join, union_all
from postloom.operators.lineage import (
    STEPS_PER_WRITE,
    materialize,
    materialize_with_metrics,
)
from postloom.operators.ranking import min_row_per_key

_MAX_PARTS = 8
_LOOKUPS_PER_CHECKPOINT = 3


def find_nearest_seed(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``seed`` and distance in ``hops``. Ties go to the smallest seed.

    Runs a multi-source breadth-first search. Each job advances several hops, which share one shuffle of the
    edges, and writes only the newly visited nodes.
    """
    frontier = materialize(seeds.selectExpr("node", "0 AS hops", "node AS seed"))
    # Zero-cost self-loops retain already visited nodes through subsequent hops.
    weighted_edges = materialize(
        edges.selectExpr(
            "stack(3, src, dst, 1, src, src, 0, dst, dst, 0) AS (node, next, cost)"
        ).distinct()
    )
    visited_parts, depth = [frontier], 0
    while True:
        reached = frontier
        for _ in range(STEPS_PER_WRITE):
            candidates = skew_join(weighted_edges, reached, ["node"]).selectExpr(
                "next AS node", "hops + cost AS hops", "seed"
            )
            reached = min_row_per_key(candidates, ["node"])
        depth += STEPS_PER_WRITE
        new_nodes, metrics = materialize_with_metrics(
            reached.join(union_all(visited_parts), "node", "left_anti"),
            farthest=F.max("hops"),
        )
        visited_parts = _append_part(visited_parts, new_nodes)
        if metrics["farthest"] != depth:
            return union_all(visited_parts)
        frontier = new_nodes.filter(F.col("hops") == depth)


def _append_part(parts: list[DataFrame], new_part: DataFrame) -> list[DataFrame]:
    """Append a partial result, compacting the list when it exceeds ``_MAX_PARTS`` to bound the query plan size."""
    return (
        [materialize(union_all([*parts, new_part]))]
        if len(parts) >= _MAX_PARTS
        else [*parts, new_part]
    )


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth``, given one ``parent`` per ``node``.

    A node whose parent is null or unknown is a root. Uses pointer jumping, so the distance covered multiplies
    with each job. When a job resolves no nodes, the remaining ones lead into cycles and get a null root and depth.
    """
    known_nodes = parents.selectExpr("node AS parent", "true AS present")
    ancestors = materialize(
        skew_join(parents, known_nodes, ["parent"], "left").selectExpr(
            "node",
            "if(present, parent, node) AS ancestor",
            "if(present, 1L, 0L) AS depth",
            "present IS NULL AS settled",
        )
    )
    resolved_parts = [ancestors.filter("settled")]
    unresolved = ancestors.filter("NOT settled")
    while True:
        lookup = union_all([*resolved_parts, unresolved]).toDF(
            "ancestor", "further", "extra", "reaches_root"
        )
        for _ in range(_LOOKUPS_PER_CHECKPOINT):
            unresolved = skew_join(unresolved, lookup, ["ancestor"]).selectExpr(
                "node",
                "further AS ancestor",
                "depth + extra AS depth",
                "reaches_root AS settled",
            )
        ancestors, metrics = materialize_with_metrics(
            unresolved, settled=F.count_if("settled")
        )
        resolved_parts = [*resolved_parts, ancestors.filter("settled")]
        unresolved = ancestors.filter("NOT settled")
        if metrics["settled"] in (0, metrics["rows"]):
            resolved = union_all(resolved_parts).selectExpr(
                "node", "ancestor AS root", "depth"
            )
            return union_all([resolved, unresolved.select("node")])
