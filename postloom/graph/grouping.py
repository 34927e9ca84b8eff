"""Connected components and community detection. Edges are treated as undirected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import skew_join
from postloom.operators.lineage import iterate, materialize, materialize_with_metrics

_SYMMETRIC_EDGES_WITH_SELF_LOOPS = (
    "stack(4, src, dst, dst, src, src, src, dst, dst) AS (node, listener)"
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node ID in it) and the component's ``size``.

    Uses randomized graph contraction (Lacki, Mirrokni and Wlodarczyk, 2018): each node merges into the node
    with the lowest seeded hash within two hops. Each iteration removes a constant fraction of the nodes, so the
    iteration count is logarithmic even on a long chain, and each iteration is cheaper than the last.
    """
    links, metrics = materialize_with_metrics(_links(edges))
    levels = []
    while metrics["rows"] or not levels:
        leaders = materialize(_elect_leaders(links, seed=len(levels)))
        levels.append(leaders)
        for endpoint in ("src", "dst"):
            links = (
                skew_join(links, leaders.toDF(endpoint, "leader"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        links, metrics = materialize_with_metrics(_links(links))

    members = levels.pop()
    for leaders in reversed(levels):
        resolved_leaders = skew_join(
            leaders, members.toDF("leader", "final"), ["leader"], "left"
        )
        members = resolved_leaders.select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    members = materialize(members)
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(members, components, ["leader"]).select(
        "node", "component", "size"
    )


def _links(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src <> dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _elect_leaders(links: DataFrame, seed: int) -> DataFrame:
    def select_lowest_hash(candidates: DataFrame) -> DataFrame:
        leader = F.expr(f"min_by(leader, struct(xxhash64({seed}, leader), leader))")
        return candidates.groupBy("listener").agg(leader).toDF("node", "leader")

    adjacency = links.selectExpr(_SYMMETRIC_EDGES_WITH_SELF_LOOPS)
    one_hop_leaders = select_lowest_hash(adjacency.withColumnRenamed("node", "leader"))
    return select_lowest_hash(
        skew_join(adjacency.filter("node <> listener"), one_hop_leaders, ["node"])
    )


def label_propagation(edges: DataFrame, iterations: int) -> DataFrame:
    """Return ``node`` and ``community`` after exactly ``iterations`` rounds of synchronous label propagation.

    Each node adopts the label with the highest total ``weight`` among its neighbours, adding 1 for its own label.
    Ties resolve to the smallest label. Weights are partially aggregated before the shuffle, so a high-degree node
    receives one row per label and task.
    """
    # Each node counts its own label through a self-loop of weight 1, regardless of its degree.
    symmetric_edges = edges.filter("src <> dst").selectExpr(
        "weight", _SYMMETRIC_EDGES_WITH_SELF_LOOPS
    )
    weight = F.when(F.col("node") == F.col("listener"), 1).otherwise(F.sum("weight"))
    adjacency = materialize(
        symmetric_edges.groupBy("node", "listener").agg(weight.alias("weight"))
    )

    def propagate_labels(labels: DataFrame) -> DataFrame:
        messages = skew_join(adjacency, labels, ["node"])
        label_weights = messages.groupBy("listener", "community").agg(
            F.sum("weight").alias("votes")
        )
        top_label = F.min(F.struct(-F.col("votes"), "community"))["community"]
        return (
            label_weights.groupBy("listener").agg(top_label).toDF("node", "community")
        )

    initial_labels = adjacency.filter("node = listener").selectExpr(
        "node", "node AS community"
    )
    return materialize(iterate(initial_labels, propagate_labels, iterations))
