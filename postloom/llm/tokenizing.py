"""Encode texts with a ``tokenizers`` vocabulary, caching token ids to avoid re-encoding repeated words.

A small set of words makes up most of a corpus. Texts are therefore split into *fragments* at boundaries where
the tokenizer would split them anyway, and each worker caches the ids per fragment. The result is identical to
encoding the full text. If that cannot be guaranteed for a tokenizer, the encoder falls back to full texts.
"""

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from postloom.llm.arrays import as_list_array, as_string_array, get_string_buffers
from postloom.llm.texts import WHITE_SPACE
from postloom.operators.workers import once_per_worker

CHUNK_BYTES = 2 << 20
REMEMBERED_BYTES = 16 << 20
FRAGMENTS_AT_A_TIME = 512
ID_BYTES = 4

# Tokenizer steps that give the same result on fragments as on full texts (GPT-2 and CLIP families).
_SAFE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_SAFE_SPLIT_PATTERNS = [r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"]

# End of the Latin, Greek and Cyrillic code point ranges. No normalizer combines two letters from these ranges.
_ALPHABETS_END = 0x530

_OTHER, _SPACE, _LETTER, _STOP = range(4)
_BYTE_KINDS = bytes(
    (
        _SPACE
        if code in WHITE_SPACE
        else (
            _LETTER
            if bytes([code]).isalpha()
            else _STOP if code in b".,;:!?" else _OTHER
        )
    )
    for code in range(256)
)


def resolve_vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return a tokenizer file's path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fragment_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of fragment boundaries: at the start of whitespace and between a letter and punctuation."""
    kinds = np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8)
    maybe_space = data <= ord(" ")
    # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
    maybe_space[1:] |= data[:-1] == 0xC2
    maybe_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (kinds[1:] == _SPACE) & ~maybe_space[:-1] | (
        kinds[1:] == _STOP
    ) & (kinds[:-1] == _LETTER)
    return is_boundary


def _allows_fragments(config: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        step = config.get(stage)
        return step.get(sequence_key, [step]) if step else []

    def may_span_boundary(token: dict) -> bool:
        content = np.frombuffer(token["content"].encode(), np.uint8)
        is_context_sensitive = (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
        )
        return is_context_sensitive or _fragment_starts(content).any()

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    if (
        not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
        or pre_tokenizers[-1]["add_prefix_space"]
    ):
        return False
    safe_splits = [
        [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            }
        ]
        for pattern in _SAFE_SPLIT_PATTERNS
    ]
    return (
        (
            pre_tokenizers[:-1] in safe_splits
            or len(pre_tokenizers) == 1
            and pre_tokenizers[0].get("use_regex", True)
        )
        and all(
            step in _SAFE_NORMALIZERS for step in get_steps("normalizer", "normalizers")
        )
        and not any(map(may_span_boundary, config["added_tokens"]))
        and not config["model"].get("dropout")
    )


def _build_char_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map letters that stay alphabetic after normalization, and a word's leading space, to their pre-tokenized form."""

    def normalize(text: str) -> str:
        return (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )

    def pre_tokenize(text: str) -> str:
        return "".join(
            piece
            for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalize(text))
        )

    letters = (
        char
        for char in map(chr, range(_ALPHABETS_END))
        if char.isalpha() and normalize(char).isalpha()
    )
    return {letter: pre_tokenize(letter) for letter in letters} | {
        " ": pre_tokenize(" a").removesuffix(pre_tokenize("a"))
    }


class Encoder:
    """Encodes each text without adding special tokens, then appends ``end_id``. Null texts are treated as empty."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        self.by_fragments = _allows_fragments(json.loads(tokenizer_json))
        max_id = max(end_id, *self.tokenizer.get_vocab().values())
        self.id_type = pa.uint16() if max_id < 1 << 16 else pa.uint32()
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(self.id_type)
        )
        if self.by_fragments:
            char_map = _build_char_map(self.tokenizer)
            self._spelling = str.maketrans(char_map)
            self._is_word = re.compile(
                f" ?[{''.join(char_map.keys() - {' '})}]+"
            ).fullmatch

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text without using the cache.

        A plain word is a single pre-token with a known character mapping, so it is passed directly to the model.
        """
        tokenize_word = self.tokenizer.model.tokenize
        id_batches = [self._known_ids[:0]]

        def encode_text(text: str) -> list[int]:
            if self.by_fragments and self._is_word(text):
                return [
                    token.id for token in tokenize_word(text.translate(self._spelling))
                ]
            return self.tokenizer.encode(text, add_special_tokens=False).ids

        for start in range(0, len(texts), FRAGMENTS_AT_A_TIME):
            batch = texts[start : start + FRAGMENTS_AT_A_TIME].to_numpy(
                zero_copy_only=False
            )
            id_batches.append(
                pa.array(list(map(encode_text, batch)), id_batches[0].type)
            )
        return pa.concat_arrays(id_batches)

    def _recall(self, fragments: pa.Array) -> pa.ListArray:
        """Look up each fragment's token ids in the cache, encoding any misses.

        The hash table is built from the chunk's fragments only, with the larger cache as the probe side.
        """
        dict_encoded = pc.dictionary_encode(fragments)
        distinct = dict_encoded.dictionary
        match_indices = pc.index_in(self._known, distinct)
        cache_indices = np.full(len(distinct), -1, np.int32)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        cache_misses = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        cache_keys = pa.concat_arrays([self._known, cache_misses])
        ids = pa.concat_arrays([self._known_ids, self._encode_each(cache_misses)])
        # Frequent fragments tend to appear early, so evict the newest entries when the cache is full.
        fill_ratio = (cache_keys.nbytes + ids.nbytes) / REMEMBERED_BYTES
        num_retained = len(ids) if fill_ratio <= 1 else int(len(ids) / fill_ratio * 0.9)
        self._known, self._known_ids = cache_keys[:num_retained], ids[:num_retained]
        return ids.take(cache_indices[dict_encoded.indices.to_numpy()])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        offsets, data = get_string_buffers(texts)
        if self.by_fragments:
            is_boundary = _fragment_starts(data)
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            encoded = self._recall(as_string_array(boundaries, data))
            offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        else:
            encoded = self._encode_each(as_string_array(offsets, data))
            offsets = encoded.offsets.to_numpy()
        terminated_ids = np.insert(
            encoded.flatten().to_numpy(), offsets[1:], self.end_id
        )
        # Arrow's allocator would otherwise retain the memory of old cache copies, on top of the executor heap.
        pa.default_memory_pool().release_unused()
        return as_list_array(offsets + np.arange(len(offsets)), terminated_ids)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer so executors need no local copy, and return a getter for the per-worker encoder."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_broadcast = spark.sparkContext.broadcast(file.read())
    return once_per_worker(
        "encoder", lambda: Encoder(tokenizer_broadcast.value, end_id)
    )


def serialize_ids(ids: pa.ListArray) -> pa.Array:
    """Serialize each id list as little-endian uint32 bytes, readable with ``numpy.frombuffer(data, "<u4")``."""
    offsets = ids.offsets.to_numpy().astype(np.int64)
    values = ids.flatten().to_numpy().astype("<u4")
    return as_string_array(
        ID_BYTES * (offsets - offsets[0]), values, pa.large_binary()
    ).cast(pa.binary())
