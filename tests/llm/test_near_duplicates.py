from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from postloom.llm import queries
from postloom.llm.minhash import MinHasher, ShingleSets
from postloom.llm.near_duplicates import NearDuplicateDetector
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_records, rows


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_duplicate_groups(docs: list[tuple], min_jaccard_pct: int) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in docs]
    groups = [{row} for row in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        if shingle_sets[a] and 100 * min(
            len(shingle_sets[a]), len(shingle_sets[b])
        ) >= min_jaccard_pct * max(len(shingle_sets[a]), len(shingle_sets[b])):
            intersection_size = len(shingle_sets[a] & shingle_sets[b])
            if 100 * intersection_size >= min_jaccard_pct * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
            ):
                merged = groups[a] | groups[b]
                for row in merged:
                    groups[row] = merged
    canonical_ids = [
        min({docs[row][0] for row in group} - {None}, default=None) for group in groups
    ]
    return [
        (doc_id, len(shingle_set), canonical_id, doc_id == canonical_id, len(group))
        for (doc_id, _), shingle_set, canonical_id, group in zip(
            docs, shingle_sets, canonical_ids, groups
        )
    ]


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimates_correct_for_hash_collisions(bits):
    hasher = MinHasher(0.8, 256, bits, 1e-5)
    errors = defaultdict(list)
    for seed in range(60):
        original = generate_text(seed, 400)
        texts = [
            original,
            *(
                apply_random_edits(original, seed, num_edits)
                for num_edits in (0, 6, 30, 400)
            ),
        ]
        estimates = hasher.estimates(
            hasher.sketch(ShingleSets.of(pa.array(texts), 5)).field("signature")
        )[0]
        for i, text in enumerate(texts):
            exact_jaccard = len(shingles(text) & shingles(original)) / len(
                shingles(text) | shingles(original)
            )
            errors[i].append(estimates[i] - exact_jaccard)
    assert all(
        abs(np.mean(samples)) < 0.025 and np.std(samples) < 0.08
        for samples in errors.values()
    )


@pytest.mark.parametrize("block_docs", [256, 4], ids=["whole families", "small blocks"])
def test_groups_match_all_pairs_reference(spark, block_docs):
    original = generate_text(1, 200)
    long_text = generate_text(2, 60_000)
    words = generate_text(3, 104).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two  WORDS",
        long_text,
        apply_random_edits(long_text, 1, 300),
    ]
    # Many variants above and below the similarity threshold, a transitive chain, and sets exactly at the threshold.
    texts += [apply_random_edits(original, seed, seed % 6) for seed in range(120)]
    texts += [
        " ".join(generate_text(4, 600).split()[start : start + 200])
        for start in range(0, 400, 14)
    ]
    texts += [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    input_rows = [(1000 - i, text) for i, text in enumerate(texts)]
    input_rows += [(None, original), (None, "alone"), (997, "one")]
    groups_df = NearDuplicateDetector(85, block_docs=block_docs).groups(
        with_conflicting_columns(documents(spark, input_rows), "node identity")
    )
    assert_same_rows(groups_df, reference_duplicate_groups(input_rows, 85))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    input_rows = [
        (5, first),
        (3, apply_random_edits(first, 1, 2)),
        (None, first),
        (7, second),
        (7, second),
        (8, None),
        (9, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, input_rows), "identity leads")
    deduped_df = NearDuplicateDetector().keep_one(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df.select("doc_id", "identity")) == [
        (doc_id, "theirs") for doc_id in (3, 7, 8, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(NearDuplicateDetector().keep_one(documents(spark, []))) == []


def test_near_duplicate_job_matches_all_pairs_reference(spark, sample_dir):
    input_rows = [
        (doc["doc_id"], doc["text"]) for doc in read_records(sample_dir, "documents")
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir),
        reference_duplicate_groups(input_rows, 85),
    )
