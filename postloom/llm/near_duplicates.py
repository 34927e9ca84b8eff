"""Near-duplicate detection using b-bit MinHash (Li and König, 2010).

Each document is represented by its set of distinct word shingles, with A-Z lower-cased; a text shorter than the
shingle width is a single shingle. Two documents share an *edge* if their Jaccard similarity meets the threshold,
and a *group* is a connected component. Shingles are compared by their 64-bit hashes.

1. Identical sets are deduplicated into one *node*.
2. LSH banding assigns nodes to *buckets*; nodes that share a bucket are candidates.
3. Candidate pairs are not enumerated. Nodes are hashed into *blocks* of bounded size, and two blocks that
   share a bucket are compared in a *cell*. First only the packed signatures are shuffled, and one task estimates
   all pairwise similarities in a cell. Texts are then joined to the nodes with a likely match, edges are
   verified on the full sets, and only enough edges to span the groups are returned.
4. Candidate families too large for one block are first compared within random blocks. Nodes connected in that
   pass are never compared again, so the cost of a very large near-duplicate group is linear in its size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from postloom.graph.grouping import connected_components
from postloom.llm.arrays import dense_ids, expand_segments
from postloom.llm.minhash import MinHasher, ShingleSets
from postloom.llm.rows import unwrap_rows, wrap_rows
from postloom.llm.texts import make_text_udf
from postloom.operators.bounded import broadcast_if_small
from postloom.operators.joins import skew_join
from postloom.operators.lineage import materialize, materialize_with_metrics
from postloom.operators.partitions import default_partition_count

# Documents are weighted by shingle count. The minimum weight bounds a block's document count as well as its bytes.
MIN_WEIGHT = 1024
MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Groups documents whose sets of ``shingle_words``-word shingles are at least ``min_percent`` similar.

    The false negative rate is about ``miss_chance`` for pairs exactly at the threshold, and far lower for more
    similar pairs. There are no false positives. ``block_docs`` controls task size and does not affect results.
    """

    min_percent: int = 80
    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    miss_chance: float = 1e-5
    block_docs: int = 256

    @property
    def _hasher(self) -> MinHasher:
        return MinHasher(
            self.min_percent / 100, self.permutations, self.bits, self.miss_chance
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``group_size`` for each row.

        ``component_id`` is the group's smallest id, and ``kept`` is true where it equals ``doc_id``. A null or
        blank text has no shingles and matches nothing. Each row is a separate document, so duplicate rows are
        grouped together. Null ids sort last. Other columns are ignored.
        """
        is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
        return self._grouped(docs).select(
            "doc_id", "n_shingles", "component_id", is_canonical, "group_size"
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per group, keeping the smallest id. Preserves all columns."""
        duplicates = self._grouped(docs).filter("group_size > 1")
        flags = materialize(
            duplicates.groupBy("identity").agg(F.bool_or("leads").alias("leads"))
        )
        rows = wrap_rows(docs, _identity())
        singletons = _join_on_identity(rows, flags.select("identity"), "left_anti")
        canonical = _join_on_identity(
            rows, flags.filter("leads").select("identity"), "left_semi"
        ).dropDuplicates(["identity"])
        return unwrap_rows(singletons.unionByName(canonical))

    def _grouped(self, docs: DataFrame) -> DataFrame:
        sketches = materialize(self._sketches(docs))
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "identity")
        distinct_sets = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(
                F.min("node").alias("node"),
                F.min(sort_key).alias("first"),
                F.count("*").alias("copies"),
            )
        )
        nodes = sketches.join(
            distinct_sets.select("node").hint("shuffle_hash"), "node", "left_semi"
        )
        clustered = materialize(
            _with_component(distinct_sets, self._links(docs, nodes))
        )
        canonical = clustered.groupBy("component").agg(
            F.min("first").alias("leader"), F.sum("copies").alias("size")
        )
        group_lookup = skew_join(
            clustered.select("fingerprint", "component"), canonical, ["component"]
        )
        return skew_join(sketches, group_lookup, ["fingerprint"], "left").select(
            "doc_id",
            "identity",
            "n_shingles",
            F.coalesce("leader.doc_id", "doc_id").alias("component_id"),
            (F.col("leader.identity") == F.col("identity")).alias("leads"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )

    def _sketches(self, docs: DataFrame) -> DataFrame:
        hasher, width = self._hasher, self.shingle_words
        sketch_udf = make_text_udf(
            lambda texts: hasher.sketch(ShingleSets.of(texts, width)), MinHasher.SKETCH
        )
        sketches = docs.select(
            "doc_id", _identity(), sketch_udf("text").alias("sketch")
        )
        return sketches.select(
            "doc_id",
            "identity",
            F.monotonically_increasing_id().alias("node"),
            "sketch.*",
        )

    def _links(self, docs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Return enough verified edges (``src``, ``dst``) between nodes to connect every group."""
        members = materialize(_find_shared_buckets(nodes))
        bounds = members.groupBy("node").agg(
            F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
        )
        weight = F.greatest("n_shingles", F.lit(MIN_WEIGHT)).alias("weight")
        candidates = materialize(
            nodes.select("node", "identity", "signature", weight).join(
                bounds.hint("shuffle_hash"), "node"
            )
        )
        joined = _join_on_identity(
            docs.select(_identity(), "text"),
            candidates.select("identity", "node"),
            "inner",
        )
        texts = materialize(joined.select("node", "text").dropDuplicates(["node"]))

        def find_edges(cells: DataFrame) -> DataFrame:
            return materialize(
                self._confirmed(self._plausible(cells, candidates), texts)
            )

        node_info = candidates.select("node", "weight", "lowest")
        initial_cells, metrics = materialize_with_metrics(
            self._mixing_cells(candidates)
        )
        if not metrics["rows"]:
            return find_edges(
                self._remaining_cells(
                    members, node_info.withColumn("component", F.col("node"))
                )
            )
        edges = find_edges(initial_cells)
        return edges.unionByName(
            find_edges(
                self._remaining_cells(
                    members, materialize(_with_component(node_info, edges))
                )
            )
        )

    def _blocks_per(self, nodes: DataFrame, *keys: str) -> DataFrame:
        """Compute the number of ``blocks`` needed for each group of nodes with the same ``keys``."""
        return nodes.groupBy(*keys).agg(
            F.ceil(F.sum("weight") / (self.block_docs * MIN_WEIGHT)).alias("blocks")
        )

    def _mixing_cells(self, candidates: DataFrame) -> DataFrame:
        """Hash oversized families into random blocks in two rounds, so the second connects the blocks of the first.

        A family is the set of nodes with the same lowest node id across their buckets (highest in the second round).
        """
        families = candidates.selectExpr(
            "node", "weight", "stack(2, 0, lowest, 1, highest) AS (deal, family)"
        )
        oversized = self._blocks_per(families, "deal", "family").filter("blocks > 1")
        block = F.pmod(F.xxhash64("deal", "node"), "blocks")
        return skew_join(families, oversized, ["deal", "family"]).select(
            F.xxhash64("deal", "family", block).alias("cell"),
            "node",
            F.col("node").alias("side"),
        )

    def _remaining_cells(self, members: DataFrame, node_info: DataFrame) -> DataFrame:
        """Build cells covering every pair of nodes that share a bucket and are not yet known to be connected.

        A node's blocking key (``home``) is its component if that exceeds one block (``solid``), otherwise its family.
        Each key is split into blocks, and a node is replicated to every block of each key it shares a bucket with.
        """
        large_components = self._blocks_per(node_info, "component").filter("blocks > 1")
        is_large = F.col("blocks").isNotNull()
        key = F.struct(
            is_large.alias("solid"),
            F.when(is_large, F.col("component")).otherwise(F.col("lowest")),
        )
        keyed = (
            skew_join(node_info, large_components, ["component"], "left")
            .withColumn("home", key)
            .drop("blocks", "lowest")
        )
        block = F.xxhash64("home", F.pmod(F.xxhash64("node"), "blocks"))
        keyed = materialize(
            skew_join(keyed, self._blocks_per(keyed, "home"), ["home"]).withColumn(
                "block", block
            )
        )
        bucket_nodes = members.select("bucket", "node").join(keyed, "node")
        targets = bucket_nodes.groupBy(
            "bucket", F.col("home").alias("host"), F.col("blocks").alias("host_blocks")
        ).agg(F.min("component").alias("least"), F.max("component").alias("greatest"))
        replicated = (
            skew_join(bucket_nodes, targets, ["bucket"])
            .filter("least <> component OR greatest <> component")
            .select("node", "component", "block", "host", "host_blocks")
            .distinct()
            .withColumn(
                "slice", F.explode(F.sequence(F.lit(0), F.col("host_blocks") - 1))
            )
            .withColumn("other", F.xxhash64("host", "slice"))
        )
        cell = F.xxhash64(F.least("block", "other"), F.greatest("block", "other"))
        side = F.when(F.col("block") == F.col("other"), F.col("component")).otherwise(
            F.col("block")
        )
        return replicated.select(cell.alias("cell"), "node", side.alias("side"))

    def _plausible(self, cells: DataFrame, signatures: DataFrame) -> DataFrame:
        """Return ``cell`` and ``node`` for nodes with a likely signature match on another ``side`` of the cell."""
        hasher = self._hasher

        def filter_likely_matches(cell: pa.Table) -> pa.Table:
            sides = cell["side"].to_numpy()
            is_similar = (
                hasher.estimates(cell["signature"].combine_chunks())
                >= hasher.least_estimate
            )
            return cell.select(["cell", "node"]).filter(
                (is_similar & (sides[:, None] != sides)).any(axis=1)
            )

        cell_signatures = cells.join(signatures.select("node", "signature"), "node")
        return _group_by_cell(cell_signatures).applyInArrow(
            filter_likely_matches, "cell long, node long"
        )

    def _confirmed(self, cells: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify exact Jaccard similarity within each cell and return a star graph (``src``, ``dst``) per component."""
        width = self.shingle_words
        min_percent = self.min_percent

        def build_edges(cell: pa.Table) -> pa.Table:
            sets = ShingleSets.of(cell["text"].combine_chunks(), width)
            intersections = _intersection_sizes(sets)
            is_similar = 100 * intersections >= min_percent * (
                sets.sizes[:, None] + sets.sizes - intersections
            )
            nodes = cell["node"].to_numpy()
            roots = nodes[_label_components(is_similar)]
            return pa.table(
                {"src": roots[roots != nodes], "dst": nodes[roots != nodes]}
            )

        return _group_by_cell(materialize(cells).join(texts, "node")).applyInArrow(
            build_edges, "src long, dst long"
        )


def _group_by_cell(rows: DataFrame) -> GroupedData:
    """Group by cell. Cell sizes are heavily skewed, so partition by range rather than hash to balance rows per task."""
    return rows.repartitionByRange(
        default_partition_count(rows.sparkSession), "cell"
    ).groupBy("cell")


def _identity() -> Column:
    """Return a 128-bit hash of the id and text, used as the join key back to the source row."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat_ws(":", doc_id, "text"))).alias("identity")


def _join_on_identity(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join on ``identity``. Texts are shuffled only if ``keys`` is too large to broadcast."""
    return skew_join(rows, broadcast_if_small(keys), ["identity"], how)


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and the bucket's ``lowest`` and ``highest`` node for buckets with multiple nodes."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bounds = members.groupBy("bucket").agg(
        F.min("node").alias("lowest"), F.max("node").alias("highest")
    )
    return skew_join(
        members, bounds.filter("lowest < highest").hint("shuffle_hash"), ["bucket"]
    )


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).select("node", "component")
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using a chunked incidence matrix product."""
    set_indices, _ = expand_segments(sets.sizes)
    shingle_ids = dense_ids(sets.hashes)
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    set_indices = set_indices[is_shared]
    columns = dense_ids(shingle_ids[is_shared])
    n_sets = len(sets.sizes)
    n_columns = int(columns.max(initial=-1)) + 1
    chunk_width = math.ceil(MATRIX_CELLS / max(n_sets, 1))
    intersections = np.zeros((n_sets, n_sets), np.int64)
    for start in range(0, n_columns, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros((n_sets, min(chunk_width, n_columns - start)), np.float32)
        incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each vertex of a symmetric adjacency matrix with the lowest vertex in its connected component."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = [root := unvisited.argmax()]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
