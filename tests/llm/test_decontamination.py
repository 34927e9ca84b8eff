import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from postloom.llm import queries
from postloom.llm.decontamination import find_benchmark_overlaps, drop_contaminated
from postloom.llm.texts import Words
from postloom.llm.wu_manber import WuManber
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_records, rows


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_overlaps(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    overlaps = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words, hit_positions, item_ids = tokenize(text), set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram]
        sorted_ids = sorted(str(item_id) for item_id in item_ids - {None})
        overlaps.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted_ids,
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return overlaps


@pytest.mark.parametrize("seed", range(20))
def test_wu_manber_finds_all_matches_with_small_vocabulary(seed):
    rng = random.Random(seed)
    min_length = rng.randint(1, 9)
    patterns = [
        rng.choices("ab", k=rng.randint(min_length, min_length + 3)) for _ in range(4)
    ]
    texts = [
        rng.choices("abc"[: 2 + seed % 2], k=rng.randint(0, 700)) for _ in range(5)
    ]
    pattern_words, text_words = (
        Words(pa.array([" ".join(tokens) for tokens in group]))
        for group in (patterns, texts)
    )
    positions, pattern_ids = WuManber(
        pattern_words, pattern_words.offsets[:-1], pattern_words.counts
    ).search(text_words)
    expected = [
        (offset + start, pattern_id)
        for offset, words in zip(text_words.offsets, texts)
        for start in range(len(words))
        for pattern_id, pattern in enumerate(patterns)
        if words[start : start + len(pattern)] == pattern
    ]
    assert sorted(zip(positions, pattern_ids)) == expected


def test_wu_manber_has_large_mean_shift():
    pattern_words = Words(pa.array([generate_text(1, 500)]))
    matcher = WuManber(pattern_words, np.arange(488), np.full(488, 13))
    assert matcher.shifts.mean() > 10


@pytest.mark.parametrize(
    "index_bytes", [1 << 20, 300], ids=["one block", "several blocks"]
)
def test_overlaps_match_reference(spark, index_bytes):
    long_text = generate_text(1, 40)
    other_text = generate_text(2, 30)
    boundary_text = " ".join(long_text.split()[30:] + other_text.split()[:10])
    items = [
        (10, long_text),
        (9, long_text),
        (9, other_text),
        (2, boundary_text),
        (3, "Two words"),
        (4, "ÉCOLE"),
        (5, None),
        (6, "?!"),
    ]
    items.append((None, "one"))
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_text} {other_text}",
        long_text.replace(" ", " -\n").replace("b", "B"),
        " ".join(long_text.split()[:12]),
        " ".join(long_text.split()[12:20]),
        f"{generate_text(3, 38)} two words",
        f"{generate_text(3, 39)} two words",
        f"{generate_text(4, 100_000)} {other_text}",
    ]
    input_rows = [*enumerate(texts), (9, texts[9]), (None, other_text)]
    docs_df = with_conflicting_columns(
        documents(spark, input_rows), "n_hit found digest"
    )
    benchmark_df = table(spark, items, "item_id", "text")
    expected = reference_overlaps(input_rows, items)
    assert_same_rows(
        find_benchmark_overlaps(docs_df, benchmark_df, index_bytes=index_bytes).drop(
            "spans"
        ),
        expected,
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, index_bytes=index_bytes)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id"), [row[:1] for row in expected if not row[-1]]
    )


def test_spans_cover_matched_words(spark):
    benchmark_df = table(spark, [(1, "b c"), (2, "c d"), (3, "f")], "item_id", "text")
    overlaps_df = find_benchmark_overlaps(
        documents(spark, [(1, "a b c d e f")]), benchmark_df
    )
    assert rows(overlaps_df.select("spans")) == [
        ([{"start": 1, "end": 4}, {"start": 5, "end": 6}],)
    ]


def test_merges_many_spans_across_index_blocks(spark):
    benchmark_df = table(
        spark, [(1, "b c"), (2, "c d"), (3, "f"), (4, "c"), (5, "g")], "item_id", "text"
    )
    overlaps_df = find_benchmark_overlaps(
        documents(spark, [(1, "a b c d e f g " * 20_000)]), benchmark_df, index_bytes=7
    )
    spans = [
        (offset + start, offset + end)
        for offset in range(0, 140_000, 7)
        for start, end in [(1, 4), (5, 6), (6, 7)]
    ]
    assert rows(overlaps_df.select("spans")) == [
        ([{"start": start, "end": end} for start, end in spans],)
    ]


def test_empty_tables_have_no_overlaps(spark):
    benchmark_df = table(spark, [(1, "a")], "item_id", "text")
    assert rows(find_benchmark_overlaps(documents(spark, []), benchmark_df)) == []
    assert rows(
        find_benchmark_overlaps(documents(spark, [(1, "a")]), benchmark_df.limit(0))
    ) == [(1, 1, 0, [], [], False)]


def test_contamination_job_matches_reference(spark, sample_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_records(sample_dir, "documents")
    ]
    items = [
        (item["item_id"], item["text"])
        for item in read_records(sample_dir, "benchmark")
    ]
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, item_ids, contaminated in reference_overlaps(docs, items)
    ]
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)
