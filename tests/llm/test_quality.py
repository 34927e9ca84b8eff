import re
from collections import Counter

import numpy as np
import pytest

from postloom.llm import queries
from postloom.llm.isolation_forest import IsolationForest
from postloom.llm.quality import fit_quality_filter, compute_rule_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_records, rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text that is all caps, symbol-heavy or repetitive."""
    words = generate_text(seed, 80).split()
    repetitive_text = " ".join(word for word in words for _ in range(5))
    return [
        " ".join(words).upper(),
        "### ".join(words),
        " | ".join(words),
        repetitive_text,
    ][seed % 4]


def test_statistics_match_reference(spark):
    passage = generate_text(1, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{passage} x {passage} {generate_text(2, 40)}",
        generate_text(3, 150_000, 7),
        generate_low_quality_text(1),
    ]
    input_rows = [*enumerate(texts), (1, ""), (None, "a\na\n \n ")]
    stats_df = compute_rule_statistics(
        with_conflicting_columns(documents(spark, input_rows), "n_words counts")
    ).select(BASE_COLUMNS)
    assert_same_rows(
        stats_df,
        [(doc_id, *reference_base_statistics(text)) for doc_id, text in input_rows],
    )


def test_anomaly_score_increases_with_distance():
    points = np.random.default_rng(0).normal(size=(1000, 3))
    scores = IsolationForest.fit(points, resolution=0.01).scores(
        np.array([[0, 0, 0], [4, 0, 0], [40, 0, 0.0]])
    )
    assert scores[0] < 0.5 < scores[1] < scores[2]


def test_filter_generalises_to_unlabelled_texts_and_unseen_defects(spark):
    input_rows = [
        (
            doc_id,
            (
                generate_low_quality_text(doc_id)
                if doc_id % 5 == 0
                else generate_text(doc_id, 40 + doc_id)
            ),
        )
        for doc_id in range(400)
    ]
    input_rows += [
        (400, " ".join(str(i**3) for i in range(90))),
        (401, None),
        input_rows[301],
    ]
    labels = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)] + [
        (None, 1),
        (201, None),
        (5, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, input_rows), "kept score")
    stats_df = compute_rule_statistics(docs_df)
    quality_filter = fit_quality_filter(
        stats_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )

    expected = [(doc_id,) for doc_id, _ in input_rows if doc_id < 400 and doc_id % 5]
    assert_same_rows(
        quality_filter.judge(stats_df).filter("kept").select("doc_id"), expected
    )
    assert quality_filter.keep(docs_df).columns == docs_df.columns
    assert_same_rows(quality_filter.keep(docs_df).select("doc_id"), expected)


@pytest.mark.parametrize(
    "given",
    [[], [(1, generate_text(1, 50)), (2, generate_low_quality_text(2)), (3, "short")]],
    ids=["empty", "unlabelled"],
)
def test_applies_only_base_rules_without_labels(spark, given):
    stats_df = compute_rule_statistics(documents(spark, given))
    predictions_df = fit_quality_filter(
        stats_df, spark.createDataFrame([], "doc_id long, quality int")
    ).judge(stats_df)
    assert rows(predictions_df.select("doc_id", "kept")) == [
        (doc_id, doc_id < 3) for doc_id, _ in given
    ]


def test_quality_job_matches_reference_statistics_and_labels(spark, sample_dir):
    predictions = queries.quality_verdicts(spark, sample_dir).toArrow()
    expected = [
        (doc["doc_id"], *reference_base_statistics(doc["text"]))
        for doc in read_records(sample_dir, "documents")
    ]
    assert_same_rows(predictions.select(BASE_COLUMNS), expected)
    prediction_by_doc = {
        row["doc_id"]: row["kept"]
        for row in predictions.to_pylist()
        if not row["base_failed"]
    }
    labels = [
        label
        for label in read_records(sample_dir, "labels")
        if label["doc_id"] in prediction_by_doc
    ]
    assert (
        np.mean(
            [prediction_by_doc[label["doc_id"]] == label["quality"] for label in labels]
        )
        > 0.95
    )
