"""Quality filtering: two fixed rules, followed by an isolation forest over heuristic text statistics.

Words are obtained by splitting the whole text on ASCII whitespace. A null or empty text has no words and fails
the fixed rules. Rows are evaluated independently, so duplicate rows and null ids get no special handling.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.llm.arrays import dense_ids, segment_sums
from postloom.llm.isolation_forest import IsolationForest
from postloom.llm.texts import Words, make_text_udf
from postloom.operators.bounded import broadcast_if_small, collect_bounded
from postloom.operators.joins import skew_join
from postloom.operators.lineage import materialize_with_metrics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
PHRASE_WINDOW = 4
SHORT_WORD_BYTES = 3
SYMBOLS = b"#*$%&|<>"
SCORE_STEPS = 1000

# Maps each per-text count to the denominator of its ratio feature, or None if it is only used as a denominator.
STATISTICS = {
    "n_words": "word_chars",
    "word_chars": None,
    "n_symbols": "word_chars",
    "n_dup_lines": "n_lines",
    "n_repeat_words": "n_words",
    "n_lines": None,
    "n_upper": "word_chars",
    "n_digits": "word_chars",
    "n_punctuation": "word_chars",
    "n_short_words": "n_words",
    "n_letterless_words": "n_words",
    "n_symbol_words": "n_words",
    "n_phrase_repeat_words": "n_words",
    "n_stutter_words": "n_words",
    "n_echo_words": "n_words",
}

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LETTER_BYTES = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
_ROWS_PER_SCORING = 256
_SAMPLING_BUCKETS = 1 << 52


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    counts = np.zeros((2, len(words.counts)), np.int64)
    for text_index, (start, end) in enumerate(
        zip(words.text_offsets, words.text_offsets[1:])
    ):
        lines = [line for line in words.data[start:end].split(b"\n") if line.strip()]
        counts[:, text_index] = len(lines), len(lines) - len(set(lines))
    return counts[0], counts[1]


def _count_nearby_repeats(words: Words, max_distance: int) -> np.ndarray:
    """Count the words in each text that repeat one of the preceding ``max_distance`` words."""
    word_keys = words.hashes + words.owners.astype(np.uint64)
    is_repeat = np.zeros(len(word_keys), bool)
    for lag in range(1, max_distance + 1):
        is_repeat[lag:] |= word_keys[lag:] == word_keys[:-lag]
    return segment_sums(is_repeat, words.offsets)


def _count_repeat_words(words: Words, width: int) -> np.ndarray:
    """Count the words in each text covered by ``width``-word n-grams that occur more than once in that text."""
    window_starts, hashes = words.windows(width)
    ngram_ids = dense_ids(hashes + words.owners[window_starts].astype(np.uint64))
    repeat_starts = window_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    covered_counts = np.minimum(np.diff(repeat_starts, append=len(words.starts)), width)
    return segment_sums(covered_counts, np.searchsorted(repeat_starts, words.offsets))


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)

    def count_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_offsets))

    def count_words_with(byte_mask: np.ndarray) -> np.ndarray:
        return segment_sums(
            np.logical_or.reduceat(byte_mask, words.starts), words.offsets
        )

    symbol_mask = words.bytes_among(SYMBOLS)
    n_lines, n_dup_lines = _count_lines(words)
    counts = {
        "n_words": words.counts,
        "word_chars": segment_sums(words.lengths, words.offsets)
        - count_bytes(words.bytes_among(_CONTINUATION_BYTES)),
        "n_symbols": count_bytes(symbol_mask),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeat_words(words, REPEAT_WINDOW),
        "n_lines": n_lines,
        "n_upper": count_bytes(words.bytes_among(string.ascii_uppercase.encode())),
        "n_digits": count_bytes(words.bytes_among(string.digits.encode())),
        "n_punctuation": count_bytes(words.bytes_among(string.punctuation.encode())),
        "n_short_words": segment_sums(words.lengths <= SHORT_WORD_BYTES, words.offsets),
        "n_letterless_words": words.counts
        - count_words_with(words.bytes_among(_LETTER_BYTES)),
        "n_symbol_words": count_words_with(symbol_mask),
        "n_phrase_repeat_words": _count_repeat_words(words, PHRASE_WINDOW),
        "n_stutter_words": _count_nearby_repeats(words, 1),
        "n_echo_words": _count_nearby_repeats(words, REPEAT_WINDOW),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in STATISTICS], list(STATISTICS)
    )


def _counts_to_ratios(counts: pa.StructArray) -> np.ndarray:
    """Build one feature row per text, converting counts to ratios so they are independent of text length."""
    cols = {name: counts.field(name).to_numpy() for name in STATISTICS}
    return np.column_stack(
        [
            cols[name] / np.maximum(cols[denom], 1)
            for name, denom in STATISTICS.items()
            if denom
        ]
    )


def _fails_fixed_rules(n_words, n_repeat_words):
    """Check whether a text is too short or too repetitive. Accepts Spark columns or NumPy arrays."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS`` counts and ``base_failed`` (whether a fixed rule failed) for each row.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line. ``n_repeat_words`` counts words in repeated 8-grams, including the first occurrence. A text fails if
    it has fewer than 20 words or more than 30% of them are in repeated 8-grams. Other columns are ignored.
    """
    statistics_udf = make_text_udf(
        _compute_text_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    statistics = docs.select("doc_id", statistics_udf("text").alias("counts")).select(
        "doc_id", "counts.*"
    )
    return statistics.withColumn(
        "base_failed", _fails_fixed_rules(F.col("n_words"), F.col("n_repeat_words"))
    )


@dataclass(frozen=True)
class QualityFilter:
    """Rejects texts that fail the fixed rules or whose anomaly score is at least ``threshold``.

    Without a ``forest`` every score is 0 and only the fixed rules apply.
    """

    forest: IsolationForest | None = None
    threshold: float = float("inf")

    def _scores(self, counts: pa.StructArray) -> np.ndarray:
        if self.forest is None:
            return np.zeros(len(counts))
        batches = np.array_split(
            _counts_to_ratios(counts), len(counts) // _ROWS_PER_SCORING + 1
        )
        return np.concatenate([self.forest.scores(batch) for batch in batches])

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``kept`` columns to the output of :func:`compute_rule_statistics`."""

        def score(counts: pa.Array) -> pa.Array:
            return pa.array(self._scores(counts))

        scored = statistics.withColumn(
            "anomaly_score", F.arrow_udf(score, "double")(F.struct(*STATISTICS))
        )
        return scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("anomaly_score") < self.threshold)
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, preserving all columns. Texts are scored without a shuffle."""

        def passes_filter(texts: pa.Array) -> pa.Array:
            counts = _compute_text_statistics(texts)
            failed = _fails_fixed_rules(
                counts.field("n_words").to_numpy(),
                counts.field("n_repeat_words").to_numpy(),
            )
            return pa.array(~failed & (self._scores(counts) < self.threshold))

        return docs.filter(make_text_udf(passes_filter, "boolean")("text"))


def select_labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled documents, the only ones whose statistics are needed for fitting."""
    labelled_ids = broadcast_if_small(labels.select("doc_id"))
    return skew_join(
        docs.select("doc_id", "text"), labelled_ids, ["doc_id"], "left_semi"
    )


def fit_quality_filter(
    statistics: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 25_600,
    resolution: float = 0.02,
    seed: int = 0,
) -> QualityFilter:
    """Fit a filter on :func:`compute_rule_statistics` output and ``labels`` (``doc_id``; ``quality`` 1 good, 0 bad).

    The forest is trained on a random sample of at most ``max_training_rows`` good rows and does not distinguish
    ratios that differ by less than ``resolution``. The threshold minimises misclassifications across all
    labelled rows. Rows that fail the fixed rules, null ids and null labels are excluded, and a document with
    conflicting labels is treated as bad. With fewer than two good rows, the filter has no forest.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    passing = skew_join(statistics.filter("NOT base_failed"), doc_labels, ["doc_id"])
    labelled, metrics = materialize_with_metrics(passing, good=F.count_if("good"))
    # Sample the rows with the smallest hashes. Pre-filter to about twice the sample size before any shuffle.
    sample_key = (
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), _SAMPLING_BUCKETS) / _SAMPLING_BUCKETS
    )
    sampled = labelled.filter(
        F.col("good") & (sample_key * metrics["good"] < 2 * max_training_rows)
    )
    training = (
        sampled.orderBy(sample_key, *STATISTICS)
        .limit(max_training_rows)
        .select(F.struct(*STATISTICS))
        .toArrow()
    )
    if training.num_rows < 2:
        return QualityFilter()
    forest = IsolationForest.fit(
        _counts_to_ratios(training.column(0).combine_chunks()), resolution, seed=seed
    )
    return QualityFilter(
        forest, _find_best_threshold(QualityFilter(forest).judge(labelled))
    )


def _find_best_threshold(scored: DataFrame) -> float:
    """Return the rejection threshold that misclassifies the fewest rows, taking the middle candidate on ties."""
    score_bin = F.floor(F.col("anomaly_score") * SCORE_STEPS).alias("step")
    net_good = F.sum(F.when(F.col("good"), 1).otherwise(-1)).alias("surplus")
    histogram = collect_bounded(
        scored.groupBy(score_bin).agg(net_good), SCORE_STEPS + 1, "score steps"
    )
    # Raising the threshold past a bin accepts its rows: the good ones become correct and the bad ones become errors.
    gains = np.zeros(SCORE_STEPS + 2, np.int64)
    gains[histogram["step"].to_numpy() + 1] = histogram["surplus"].to_numpy()
    cumulative_gains = np.cumsum(gains)
    best_bins = np.flatnonzero(cumulative_gains == cumulative_gains.max())
    return float(best_bins[len(best_bins) // 2] / SCORE_STEPS)
