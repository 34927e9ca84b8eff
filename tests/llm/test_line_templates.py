import re
from collections import defaultdict
from itertools import combinations

from postloom.llm import queries
from postloom.llm.line_templates import LineTemplateFilter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_records, rows


def extract_templates(line: str) -> set[tuple]:
    words = re.findall(r"[^ \t-\r]+", line)
    masked = ["<*>" if re.search("[0-9]", word) else word for word in words]
    tokens = masked if 2 * masked.count("<*>") <= len(masked) else words
    suffix = tokens[2:]
    segments = [
        tuple(suffix[len(suffix) * i // 4 : len(suffix) * (i + 1) // 4])
        for i in range(4)
    ]
    templates = set()
    for wildcard_indices in [
        (),
        *combinations(range(4), 1),
        *combinations(range(4), 2),
    ] * bool(tokens):
        fixed_tokens = (
            *tokens[:2],
            *(
                token
                for i in range(4)
                if i not in wildcard_indices
                for token in segments[i]
            ),
        )
        if not wildcard_indices or len(fixed_tokens) - fixed_tokens.count("<*>") >= max(
            4, len(tokens) / 2
        ):
            templates.add((len(tokens), wildcard_indices, fixed_tokens))
    return templates


def reference_deduplication(docs: list[tuple], min_docs: int) -> list[tuple]:
    texts_by_template = defaultdict(set)
    for text in {text for _, text in docs if text}:
        for line in text.split("\n"):
            for template in extract_templates(line):
                texts_by_template[template].add(text)

    def should_keep(line: str) -> bool:
        return all(
            len(texts_by_template[template]) < min_docs
            for template in extract_templates(line)
        )

    return [
        (doc_id, text and "\n".join(filter(should_keep, text.split("\n"))))
        for doc_id, text in docs
    ]


def test_removes_templated_lines_and_keeps_prose(spark):
    def build_page(doc_id: int) -> str:
        name = SYLLABLES[doc_id]
        footer = f"Posted by {name} in the forum for {name}ology fans today"
        return f"Page {doc_id} of 99\n{generate_text(doc_id, 30, 10)}\n\n{doc_id} {doc_id + 1} 7\n{footer}"

    deduped_df = LineTemplateFilter(min_docs=5).deduplicate(
        documents(spark, [(doc_id, build_page(doc_id)) for doc_id in range(5)])
    )
    dropped_lines = [
        {"line_no": 0, "template": "Page <*> of <*>"},
        {"line_no": 6, "template": "Posted by <*> <*> the forum <*> <*> fans today"},
    ]
    expected = [
        (doc_id, "\n".join(build_page(doc_id).split("\n")[1:-1]), 7, 2, dropped_lines)
        for doc_id in range(5)
    ]
    assert rows(deduped_df) == expected


def test_edge_case_rows_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{text}\nShare  this\tpage\r" for text in EDGE_CASE_TEXTS),
    ]
    texts += [
        "again\n" * 20_000 + "Share this page",
        *["only copies have this line"] * 5,
    ]
    input_rows = [*enumerate(texts), (None, "one\n"), (3, "one")]
    deduped_df = LineTemplateFilter(min_docs=3).deduplicate(
        with_conflicting_columns(documents(spark, input_rows), "digest lines dropped")
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), reference_deduplication(input_rows, 3)
    )


def test_keep_first_preserves_first_occurrence_and_drops_emptied_rows(spark):
    input_rows = [
        (None, "menu\nz"),
        (2, "menu\na"),
        (9, "menu\na"),
        (3, "b\nmenu"),
        (4, "menu\n "),
        (5, None),
        (6, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, input_rows), "digest remaining")
    deduped_df = LineTemplateFilter(min_docs=3, keep_first=True).drop_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(None, "z"), *input_rows[1:3], (3, "b"), *input_rows[5:]],
    )


def test_removes_only_recurring_line_from_large_document(spark):
    unique_text = "\n".join(map(str, range(60_000)))
    deduped_df = LineTemplateFilter(min_docs=2).drop_lines(
        documents(spark, [(1, f"menu\n{unique_text}"), (2, "menu\nshort")])
    )
    assert rows(deduped_df) == [(1, unique_text), (2, "short")]


def test_empty_input_returns_no_rows(spark):
    assert rows(LineTemplateFilter().deduplicate(documents(spark, []))) == []


def test_line_dedup_job_matches_reference(spark, sample_dir):
    input_rows = [
        (doc["doc_id"], doc["text"]) for doc in read_records(sample_dir, "documents")
    ]
    assert_same_rows(
        queries.line_dedup(spark, sample_dir).select("doc_id", "text"),
        reference_deduplication(input_rows, 10),
    )
