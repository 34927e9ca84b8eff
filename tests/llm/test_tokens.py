"""Tests for tokenization, token files and sequence packing."""

import json
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from postloom.llm import packing, queries, tokenizing
from postloom.llm.token_files import TokenFile, read_token_files, write_token_files
from postloom.llm.tokenizing import Encoder, resolve_vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_records, rows

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    *"ab Z9  \n\n\t\r.,!?'#\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301éΣİ語🙂",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def reference_token_ids(
    vocabulary: str, texts: list[str | None], eos_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_file(vocabulary))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def serialize_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_contiguous_packing(placements: list[tuple], capacity: int) -> int:
    """Assert that (sequence_id, offset, length) rows are contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("vocabulary", [WORD_BPE, BYTE_BPE])
def test_fragment_encoding_matches_full_text_encoding(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 15_000)
    encoder = Encoder(Path(resolve_vocabulary_file(vocabulary)).read_text(), 7)
    rng = random.Random(1)
    assert encoder.by_fragments
    random_batches = (
        ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=30)) for _ in range(1000)]
        for _ in range(4)
    )
    unicode_texts = [
        f"{char} a{char}{char}b {char}Σ" for char in map(chr, range(0x600))
    ]
    for texts in [EDGE_CASE_TEXTS, [None], *random_batches, unicode_texts]:
        assert encoder.encode(
            pa.array(texts, pa.string())
        ).to_pylist() == reference_token_ids(vocabulary, texts, 7)


def test_unsupported_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(Path(resolve_vocabulary_file(BYTE_BPE)).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(tokenizer_config), 70_000)
    expected = encoder.tokenizer.encode("one, two\nthree").ids
    assert encoder.encode(pa.array(["one, two\nthree", None])).to_pylist() == [
        [*expected, 70_000],
        [70_000],
    ]


def test_token_files_preserve_order_and_support_zero_copy_random_access(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "# #",
        *(generate_text(seed, seed) for seed in range(60)),
        "a b c " * 400_000,
    ]
    input_rows = [(None, "first"), (0, None), *enumerate(texts)]
    docs_df = with_conflicting_columns(documents(spark, input_rows[::-1]), "ids start")
    manifest_df = write_token_files(
        docs_df,
        str(tmp_path),
        resolve_vocabulary_file(WORD_BPE),
        2,
        sequence_length=16,
        file_tokens=500,
    )
    # Simulate an orphan file from a failed task; it is not listed in the manifest.
    (tmp_path / "tokens-000000-0000-lost.arrow").write_bytes(b"partial")

    ids_per_doc = reference_token_ids(WORD_BPE, [text for _, text in input_rows], 2)
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc_id, start, serialize_token_ids(ids))
        for (doc_id, _), start, ids in zip(input_rows, starts, ids_per_doc)
    ]
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)

    token_stream = [token for ids in ids_per_doc for token in ids]
    for entry in manifest_df.collect():
        token_file = TokenFile(str(tmp_path / entry.file))
        assert len(token_file) == entry.n_sequences
        for index in {0, len(token_file) // 2, len(token_file) - 1}:
            allocated_before = pa.total_allocated_bytes()
            tokens, mask = token_file[index]
            assert (
                pa.total_allocated_bytes() <= allocated_before
                and not tokens.flags.owndata
            )
            unpadded_length, start = (
                min(entry.n_tokens - 16 * index, 16),
                entry.first_token + 16 * index,
            )
            assert mask.to_pylist() == [True] * unpadded_length + [False] * (
                16 - unpadded_length
            )
            assert tokens.tolist() == token_stream[start : start + unpadded_length] + [
                0
            ] * (16 - unpadded_length)


def test_empty_input_produces_no_files_or_sequences(spark, tmp_path):
    empty_df = documents(spark, [])
    vocabulary = resolve_vocabulary_file(BYTE_BPE)
    assert rows(write_token_files(empty_df, str(tmp_path), vocabulary, 2)) == []
    assert rows(read_token_files(spark, str(tmp_path))) == []
    assert (
        rows(packing.pack_pieces(packing.tokenize_and_split(empty_df, vocabulary, 0)))
        == []
    )


def test_token_export_matches_reference_tokenizer(spark, sample_dir):
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_records(sample_dir, "documents")
    )
    ids_per_doc = reference_token_ids(WORD_BPE, [text for _, text in docs], 2)
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc[0], start, len(ids), zlib.crc32(serialize_token_ids(ids)))
        for doc, start, ids in zip(docs, starts, ids_per_doc)
    ]
    assert_same_rows(queries.token_export(spark, sample_dir), expected)


@pytest.mark.parametrize("seed", range(30))
def test_subset_sum_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    length_counts = {
        length: rng.randint(0, 5) for length in rng.sample(range(3, 60), 4)
    }
    capacity = rng.randint(0, 150)
    candidates = product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    solution = packing.solve_subset_sum(length_counts, capacity)
    assert solution <= Counter(length_counts)
    assert sum(solution.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


def test_packing_beats_best_fit_and_leaves_invalid_lengths_unassigned(spark):
    # On this input, best-fit decreasing uses 11 sequences for every 9 in the optimal packing.
    lengths = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120 + [None, 0, 101]
    pieces_df = with_conflicting_columns(
        spark.createDataFrame([(length,) for length in lengths], "length int"),
        "rank lot offset",
    )
    packed_df = packing.pack_pieces(pieces_df, capacity=100)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id"]
    placements = rows(packed_df.select("sequence_id", "offset", "length"))
    assert (
        assert_contiguous_packing(
            [row for row in placements if row[0] is not None], 100
        )
        == 90
    )
    assert {row[2] for row in placements if row[0] is None} == {None, 0, 101} and len(
        placements
    ) == len(lengths)


def test_assembled_sequences_contain_all_document_pieces(spark):
    input_rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, " a" * 31, " a" * 32, " a" * 63, generate_text(1, 3000)]
        ),
        (3, "one"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, input_rows), "ids piece")
    pieces_df = packing.tokenize_and_split(
        docs_df, resolve_vocabulary_file(BYTE_BPE), 0, 32
    )
    expected = []
    for (doc_id, _), ids in zip(
        input_rows, reference_token_ids(BYTE_BPE, [text for _, text in input_rows], 0)
    ):
        expected += [
            (doc_id, serialize_token_ids(ids[max(end - 32, 0) : end]))
            for end in range(len(ids), 0, -32)
        ]
    actual = [
        (doc_id, ids[4 * (end - length) : 4 * end])
        for _, ids, doc_ids, lengths in rows(
            packing.assemble_sequences(packing.pack_pieces(pieces_df, 32))
        )
        for doc_id, length, end in zip(doc_ids, lengths, accumulate(lengths))
    ]
    assert_same_rows(actual, expected)


def test_splits_very_long_document_without_truncation(spark):
    pieces_df = packing.tokenize_and_split(
        documents(spark, [(1, " a" * 1_000_000)]),
        resolve_vocabulary_file(BYTE_BPE),
        0,
        8,
    )
    spans = pieces_df.select("piece", "start", "length").toArrow().sort_by("piece")
    assert spans["length"].to_pylist() == [1] + [8] * 125_000
    assert spans["start"].to_pylist() == [0, *range(1, 1_000_000, 8)]


def test_sequence_packing_splits_correctly_and_is_near_optimal(spark, sample_dir):
    docs = read_records(sample_dir, "documents")
    expected = []
    for doc, ids in zip(
        docs, reference_token_ids(BYTE_BPE, [doc["text"] for doc in docs], 0)
    ):
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (
                    doc["doc_id"],
                    piece,
                    start,
                    end - start,
                    zlib.crc32(serialize_token_ids(ids[start:end])),
                )
            )
    packed = queries.sequence_packing(spark, sample_dir).toArrow()
    assert_same_rows(packed.drop(["sequence_id", "offset"]), expected)
    n_sequences = assert_contiguous_packing(
        rows(packed.select(["sequence_id", "offset", "length"])), 2048
    )
    assert n_sequences <= sum(piece[3] for piece in expected) / 2048 + 2
