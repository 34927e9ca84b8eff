import re
import textwrap

import pytest

from postloom.llm import queries
from postloom.llm.licence_templates import APACHE_HEADER, MIT, TEMPLATES
from postloom.llm.licences import scan_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plan, read_records, rows


def dice(first: str, second: str) -> float:
    a, b = (
        set(zip(words, words[1:]))
        for words in (re.findall(r"\w+", text.lower()) for text in (first, second))
    )
    return 2 * len(a & b) / (len(a) + len(b))


def test_detects_every_template_embedded_in_text(spark):
    input_rows = [
        (doc_id, f"{generate_text(1, 30)}\n{text}\n{generate_text(2, 30)}")
        for doc_id, (_, text) in enumerate(TEMPLATES)
    ]
    matches_df = scan_licences(documents(spark, input_rows)).select(
        "doc_id", "matches.license", "dice"
    )
    assert_same_rows(
        matches_df,
        [(doc_id, [licence], 1.0) for doc_id, (licence, _) in enumerate(TEMPLATES)],
    )


def test_detection_tolerates_formatting_spelling_and_minor_edits(spark):
    commented_header = textwrap.indent(textwrap.fill(APACHE_HEADER, 60), "# ")
    expected_by_text = {
        f"{commented_header}\nimport os\n{generate_text(1, 400, 8)}": ["Apache-2.0"],
        f"(c) 2021 Ann. All rights reserved.\n\n{apply_random_edits(MIT, 1, 3)}": [
            "MIT",
            "LicenseRef-All-Rights-Reserved",
        ],
        f"{generate_text(2, 50_000)} RELEASED UNDER THE MIT LICENCE. {generate_text(3, 20)}": [
            "MIT"
        ],
        "This work is licensed under the Imaginary License.": [],
        "We argued about the MIT License and were released under the old bridge.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    input_rows = [
        *enumerate(expected_by_text),
        (0, next(iter(expected_by_text))),
        (None, None),
    ]
    matches_df = scan_licences(
        with_conflicting_columns(documents(spark, input_rows), "matches license")
    ).select("doc_id", "matches.license")
    assert_same_rows(
        matches_df, [(doc_id, expected_by_text[text]) for doc_id, text in input_rows]
    )


def test_length_filter_has_no_false_negatives(spark):
    words = generate_text(1, 300).replace(".", "").split()
    templates = [(f"own-{size}", " ".join(words[:size])) for size in (7, 31, 61, 121)]
    input_rows = [(size, " ".join(words[size % 3 : size])) for size in range(4, 200)]
    expected = []
    for size, text in input_rows:
        neg_dice, name = min(
            (-dice(text, template_text), name) for name, template_text in templates
        )
        expected.append(
            (size, name, -neg_dice) if -neg_dice >= 0.8 else (size, None, None)
        )
    assert_same_rows(
        scan_licences(documents(spark, input_rows), templates).drop("matches"), expected
    )


def test_empty_inputs_match_nothing_and_oversized_templates_raise(spark):
    assert rows(scan_licences(documents(spark, []))) == []
    assert rows(scan_licences(documents(spark, [(1, MIT)]), [])) == [
        (1, None, None, [])
    ]
    with pytest.raises(ValueError, match="several passes"):
        scan_licences(documents(spark, []), [("huge", "x" * 3_000_000)])


def test_scan_job_detects_licences_without_python_udfs_or_shuffle(spark, sample_dir):
    matches_df = queries.licence_scan(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", executed_plan(matches_df))
    licences_by_doc = dict(rows(matches_df.select("doc_id", "matches.license")))
    for doc in read_records(sample_dir, "documents"):
        if "Released under the MIT License." in doc["text"].split("\n"):
            assert "MIT" in licences_by_doc[doc["doc_id"]]
        assert not licences_by_doc[doc["doc_id"]] or re.search(
            "licens|rights", doc["text"].lower()
        )
