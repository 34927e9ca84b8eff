"""Benchmark decontamination: find n-gram overlaps between documents and benchmark items.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased. A *window* is a word
n-gram of an item; a non-empty item with fewer than n words forms a single window. A word in a document is a
*hit* if it is part of a matching window.
"""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.llm.arrays import as_list_array, expand_segments, sizes_to_offsets
from postloom.llm.rows import unwrap_rows, wrap_rows
from postloom.llm.texts import Words, make_text_udf
from postloom.llm.wu_manber import WuManber
from postloom.operators.joins import skew_join, union_all
from postloom.operators.lineage import materialize
from postloom.operators.workers import once_per_worker

SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)
WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
INDEX_BYTES = 8 << 20

_MATCH_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"
)


class _WindowIndex:
    """Inverted index from distinct windows to the benchmark items that contain them."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, width: int):
        words = Words(texts, SEPARATORS, lower=True)
        starts, hashes = words.windows(width)
        _, unique_idx, window_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        posting_windows, self.holders = np.divmod(
            np.unique(window_ids * len(item_ids) + words.owners[starts]),
            len(item_ids) or 1,
        )
        self.holder_offsets = sizes_to_offsets(np.bincount(posting_windows))
        self.item_ids = item_ids

        starts = starts[unique_idx]
        self.lengths = np.minimum(words.counts[words.owners[starts]], width)
        # The shortest pattern limits the Wu-Manber shift, so bucket windows by length and search each bucket separately.
        length_buckets = np.log2(self.lengths).astype(int)
        groups = [
            np.flatnonzero(length_buckets == bucket)
            for bucket in np.unique(length_buckets)
        ]
        self.searches = [
            (group, WuManber(words, starts[group], self.lengths[group]))
            for group in groups
        ]

    def find(self, texts: pa.Array) -> pa.StructArray:
        words = Words(texts, SEPARATORS, lower=True)
        positions, window_ids = np.zeros((2, 0), np.int64)
        for group, matcher in self.searches:
            group_positions, pattern_ids = matcher.search(words)
            positions = np.append(positions, group_positions)
            window_ids = np.append(window_ids, group[pattern_ids])
        fields = [
            words.counts,
            self._spans(words, positions, window_ids),
            self._items(words, positions, window_ids),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "spans", "item_ids"])

    def _spans(
        self, words: Words, positions: np.ndarray, window_ids: np.ndarray
    ) -> pa.ListArray:
        order = np.argsort(positions)
        starts = positions[order]
        max_ends = np.maximum.accumulate((positions + self.lengths[window_ids])[order])
        is_span_start = starts >= np.append(0, max_ends)[:-1]
        starts = starts[is_span_start]
        ends = max_ends[np.roll(is_span_start, -1)]
        text_offsets = words.offsets[words.owners[starts]]
        spans = pa.StructArray.from_arrays(
            [starts - text_offsets, ends - text_offsets], ["start", "end"]
        )
        return as_list_array(np.searchsorted(starts, words.offsets), spans)

    def _items(
        self, words: Words, positions: np.ndarray, window_ids: np.ndarray
    ) -> pa.ListArray:
        text_idx, window_ids = np.unique([words.owners[positions], window_ids], axis=1)
        pair_idx, posting_idx = expand_segments(
            self.holder_offsets[window_ids + 1] - self.holder_offsets[window_ids]
        )
        text_idx, item_idx = np.unique(
            [
                text_idx[pair_idx],
                self.holders[self.holder_offsets[window_ids[pair_idx]] + posting_idx],
            ],
            axis=1,
        )
        return as_list_array(
            np.searchsorted(text_idx, np.arange(len(words.offsets))),
            self.item_ids.take(item_idx),
        )


def _blocks(items: DataFrame, index_bytes: int) -> list[DataFrame]:
    """Deduplicate items and hash-partition them into one or more blocks of about ``index_bytes``."""
    items = items.select(F.col("item_id").cast("string"), "text").distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / index_bytes)
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block)
        for block in range(num_blocks)
    ]


def _with_block_matches(docs: DataFrame, block: DataFrame, width: int) -> DataFrame:
    """Add each ``text``'s matches against one block of items, and its MD5 ``digest``."""
    broadcast_items = docs.sparkSession.sparkContext.broadcast(
        [column.combine_chunks() for column in block.toArrow().columns]
    )
    get_index = once_per_worker(
        "benchmark", lambda: _WindowIndex(*broadcast_items.value, width)
    )
    matches = docs.withColumn(
        "found",
        make_text_udf(lambda texts: get_index().find(texts), _MATCH_SCHEMA)("text"),
    )
    return matches.select(*docs.columns, "found.*", F.md5("text").alias("digest"))


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap.

    With starts and ends sorted independently, a new span begins wherever a start is at or after the previous end.
    """

    def make_span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    boundaries = F.zip_with(
        F.sort_array(spans["start"]),
        F.array_prepend(F.sort_array(spans["end"]), None),
        make_span,
    )
    gaps = F.filter(
        boundaries,
        lambda boundary: F.coalesce(boundary["start"] >= boundary["end"], F.lit(True)),
    )
    return F.zip_with(
        F.array_compact(gaps["start"]), F.array_compact(gaps["end"]), make_span
    )


def _with_overlaps(
    docs: DataFrame,
    items: DataFrame,
    width: int,
    min_hit_percent: int,
    index_bytes: int,
) -> DataFrame:
    first_block, *other_blocks = _blocks(items, index_bytes)
    matches = _with_block_matches(docs, first_block, width)
    if other_blocks:
        block_matches = (
            _with_block_matches(docs.select("text"), block, width).filter(
                "size(spans) > 0"
            )
            for block in other_blocks
        )
        other_matches = union_all(
            materialize(df.select("digest", "spans", "item_ids").distinct())
            for df in block_matches
        )
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(f"more_{name}")
            for name in ("spans", "item_ids")
        )
        matches = skew_join(
            matches, other_matches.groupBy("digest").agg(*agg_exprs), ["digest"], "left"
        ).withColumns(
            {
                "spans": F.coalesce(
                    _merge_spans(F.concat("spans", "more_spans")), "spans"
                ),
                "item_ids": F.coalesce(
                    F.concat("item_ids", "more_item_ids"), "item_ids"
                ),
            }
        )
    overlaps = matches.withColumns(
        {
            "item_ids": F.array_sort(F.array_distinct(F.array_compact("item_ids"))),
            "n_hit": F.expr(
                "aggregate(spans, 0L, (hit, span) -> hit + span.end - span.start)"
            ),
        }
    )
    n_hit = F.col("n_hit")
    return overlaps.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
    )


def find_benchmark_overlaps(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Find the n-gram overlap between each row of ``docs`` and the benchmark ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit``, the ``spans`` of matched words (0-based ``start``, exclusive ``end``),
    the sorted distinct matching ``item_ids`` as strings, and ``contaminated``, which is true if there is a match
    and at least ``min_hit_percent`` of all words are matched. Null and empty texts have no words. Items with a
    null id still match but are not listed. Duplicate rows and null document ids get no special handling; other
    columns are ignored.

    Only about ``index_bytes`` of item text are collected and broadcast at a time. Up to that size, documents are
    scanned once with no shuffle; beyond it they are scanned once per block of items, with the same result.
    """
    overlaps = _with_overlaps(
        docs.select("doc_id", "text"), items, window_words, min_hit_percent, index_bytes
    )
    return overlaps.select(
        "doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_benchmark_overlaps` flags as contaminated, preserving all columns."""
    overlaps = _with_overlaps(
        wrap_rows(docs, "text"), items, window_words, min_hit_percent, index_bytes
    )
    return unwrap_rows(overlaps.filter("NOT contaminated"))
