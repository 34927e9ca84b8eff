"""Weighted PageRank.

Dangling nodes (those without outgoing edges) distribute their score across all nodes, which normally requires a
global sum, and therefore a separate job, in every iteration. Here they are lumped into one pooled node with an edge
to every node (Ipsen and Selee, 2007). Each iteration is then one join and one sum, and the final iteration recovers
the individual node scores.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.bounded import create_local_df
from postloom.operators.joins import skew_join, union_all
from postloom.operators.lineage import iterate, materialize, materialize_with_metrics
from postloom.sources.schemas import LONG, fields, record

_POOLED_NODE_ID = -1


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return ``node`` and ``score`` after exactly ``iterations`` rounds, starting from uniform scores.

    Edges must have a positive ``weight``.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    transitions = _build_transitions(materialize(edges), damping)

    def propagate(scores: DataFrame, group_key: str = "lump") -> DataFrame:
        contribution = F.col("teleport") + F.col("share") * F.col("score") * damping
        return (
            skew_join(transitions, scores, ["src"])
            .groupBy(group_key)
            .agg(F.sum(contribution))
            .toDF("src", "score")
        )

    initial_scores = (
        transitions.filter(F.col("src") == _POOLED_NODE_ID)
        .groupBy("lump")
        .agg(F.sum("share"))
        .toDF("src", "score")
    )
    return (
        propagate(iterate(initial_scores, propagate, iterations - 1), group_key="dst")
        .toDF("node", "score")
        .dropna()
    )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Build the transition table for the lumped graph.

    Each row passes a ``share`` of state ``src``'s score, plus a fixed ``teleport`` term, to node ``dst`` in state
    ``lump``. Every non-dangling node has its own state. States use numeric IDs to keep rows small during iteration.
    """
    endpoints = edges.selectExpr(
        "stack(2, src, double(weight), dst, 0D) AS (node, sent)"
    )
    state_id = F.when(F.col("sent") > 0, F.monotonically_increasing_id()).otherwise(
        _POOLED_NODE_ID
    )
    out_weights = endpoints.groupBy("node").agg(F.sum("sent").alias("sent"))
    nodes, metrics = materialize_with_metrics(out_weights.withColumn("lump", state_id))
    uniform_share = 1 / max(metrics["rows"], 1)

    targets = nodes.selectExpr("node AS dst", "lump")
    normalized_edges = skew_join(
        edges.withColumnRenamed("src", "node"), nodes, ["node"]
    ).selectExpr("lump AS src", "dst", "weight / sent AS share")
    pool_edges = targets.withColumns(
        {
            "src": F.lit(_POOLED_NODE_ID),
            "share": F.lit(uniform_share),
            "teleport": F.lit((1 - damping) * uniform_share),
        }
    )
    # The pooled node's edges also carry the teleport term, so it needs a score even when there are no dangling nodes.
    pool_self_loop = create_local_df(
        edges.sparkSession,
        record(fields("src lump", LONG)),
        [(_POOLED_NODE_ID, _POOLED_NODE_ID)],
    )
    transitions = union_all(
        [skew_join(normalized_edges, targets, ["dst"]), pool_edges, pool_self_loop]
    )
    return materialize(transitions.fillna(0.0, ["share", "teleport"]))
