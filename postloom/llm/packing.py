"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so the packing plan is computed from the length histogram, which has
at most one row per length regardless of corpus size. Spark then ranks the pieces within each length and joins
each rank to its planned slot. Packing is global across the corpus, which avoids leaving a partially filled
sequence in every partition.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from postloom.llm.arrays import as_list_array, expand_segments, sizes_to_offsets
from postloom.llm.rows import wrap_rows
from postloom.llm.texts import iter_chunk_slices
from postloom.llm.tokenizing import CHUNK_BYTES, serialize_ids, broadcast_encoder
from postloom.operators.bounded import collect_bounded, create_local_df
from postloom.operators.lineage import materialize
from postloom.operators.partitions import default_partition_count
from postloom.sources.schemas import INT, LONG, fields, record

CAPACITY = 2048

_SLOT_SCHEMA = record(
    fields("length first_rank end_rank per_sequence first_sequence first_offset", LONG)
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    as little-endian 32-bit integers. The first piece holds the remainder and all others are full. A null or empty
    text yields only ``eos_id``. Duplicate rows and null ids get no special handling; other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, eos_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                yield _pieces(
                    batch["doc_id"][chunk],
                    get_encoder().encode(batch["text"][chunk]),
                    capacity,
                )

    schema = record(
        docs.select("doc_id").schema,
        piece=INT,
        start=LONG,
        length=LONG,
        ids=BinaryType(),
    )
    return docs.select("doc_id", "text").mapInArrow(tokenize_batches, schema)


def _pieces(doc_ids: pa.Array, ids: pa.ListArray, capacity: int) -> pa.RecordBatch:
    """Split token ids into pieces using offsets into the same buffer, to avoid copying a long document per piece."""
    doc_lengths = ids.value_lengths().to_numpy().astype(np.int64)
    doc, piece = expand_segments(-(-doc_lengths // capacity))
    ends = (doc_lengths[doc] - 1) % capacity + 1 + piece * capacity
    lengths = np.minimum(ends, capacity)
    columns = {
        "doc_id": doc_ids.take(doc),
        "piece": piece.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
    }
    return pa.record_batch(
        columns
        | {
            "ids": serialize_ids(
                as_list_array(sizes_to_offsets(lengths), ids.flatten())
            )
        }
    )


def solve_subset_sum(available: Mapping[int, int], target: int) -> Counter[int]:
    """Select lengths, up to their ``available`` counts, with the largest sum that does not exceed ``target``.

    Uses a bitset in which bit ``s`` is set if the lengths seen so far can sum to ``s``. Lengths are processed in
    input order until ``target`` is reachable. Backtracking uses as few copies of each as the earlier lengths allow.
    """
    reachable = 1
    target_mask = (2 << target) - 1
    history = []
    for length, count in available.items():
        if reachable >> target:
            break
        if length <= target:
            history.append((length, reachable))
            usable, copies = min(count, target // length), 1
            while usable:
                copies = min(copies, usable)
                reachable |= (reachable << copies * length) & target_mask
                usable, copies = usable - copies, 2 * copies
    selected = Counter()
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> remaining & 1:
            selected[length] += 1
            remaining -= length
    return selected


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns (counts by length) that cover ``histogram``, each with its number of sequences.

    Each pattern takes the longest remaining piece and fills the rest of the capacity as fully as possible,
    preferring long pieces so that short ones remain to fill gaps. It stays optimal until its pieces run out.
    """
    available = Counter(dict(sorted(histogram.items(), reverse=True)))
    while available:
        longest = next(iter(available))
        available[longest] -= 1
        pattern = Counter([longest]) + solve_subset_sum(available, capacity - longest)
        available[longest] += 1
        n_sequences = min(
            available[length] // copies for length, copies in pattern.items()
        )
        for length, copies in pattern.items():
            available[length] -= n_sequences * copies
            if not available[length]:
                del available[length]
        yield pattern, n_sequences


def _slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield the packing plan as ``_SLOT_SCHEMA`` rows, mapping each length and rank range to sequence positions."""
    ranks, first_sequence = Counter(), 0
    for pattern, n_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, ranks[length], ranks[
                length
            ] + n_sequences * copies, copies, first_sequence, offset
            ranks[length] += n_sequences * copies
            offset += length * copies
        first_sequence += n_sequences


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack rows by ``length``, assigning each a zero-based ``sequence_id`` and an ``offset``, without gaps.

    These two columns are overwritten and all others are preserved. Duplicate rows get separate positions; rows of
    equal length are interchangeable. Rows whose length is null or outside 1 to ``capacity`` get nulls.
    """
    spark = pieces.sparkSession
    length = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("long")
    )
    rows = wrap_rows(
        pieces, length.alias("length"), F.monotonically_increasing_id().alias("number")
    )
    # Full-length pieces can dominate the table, so salt each length to rank it in parallel and avoid skew.
    rows = materialize(
        rows.withColumn(
            "lot", F.pmod(F.xxhash64("number"), default_partition_count(spark))
        )
    )

    salt_counts = materialize(rows.groupBy("length", "lot").count())
    totals = collect_bounded(
        salt_counts.filter("length > 0").groupBy("length").sum("count"),
        capacity,
        "piece lengths",
    )
    histogram = dict(zip(*totals.to_pydict().values()))
    # Each pattern nearly exhausts a length, so the size of the plan depends on the capacity, not the corpus size.
    slots = F.broadcast(
        create_local_df(spark, _SLOT_SCHEMA, _slots(histogram, capacity))
    ).alias("slot")

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("count")
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "lot").orderBy("number")) - 1
    )
    ranked = rows.join(
        salt_counts.withColumn("before", rank_offset).hint("shuffle_hash"),
        ["length", "lot"],
    )
    ranked = ranked.select(
        "row", "length", (F.col("before") + local_rank).alias("rank")
    ).alias("piece")
    join_condition = F.expr(
        "piece.length = slot.length AND rank >= first_rank AND rank < end_rank"
    )
    packed_row = (
        F.col("row")
        .withField(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
        .withField(
            "offset",
            F.expr("first_offset + (rank - first_rank) % per_sequence * slot.length"),
        )
    )
    return (
        ranked.join(slots, join_condition, "left")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id`` into concatenated ``ids`` and their ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
