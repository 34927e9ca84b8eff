"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from postloom.llm.arrays import (
    as_string_array,
    get_string_buffers,
    expand_segments,
    sizes_to_offsets,
    splitmix64_mix,
)

WHITE_SPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` each, aligned to text boundaries, to limit a task's memory usage."""
    offsets, _ = get_string_buffers(texts)
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // chunk_bytes)) + 1
    return map(slice, [0, *boundaries], [*boundaries, len(texts)])


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column in chunks.

    The UDF is marked non-deterministic only to stop Spark from inlining it into a filter and evaluating it twice.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


class Words:
    """A batch of texts split into words, which are maximal runs of characters not in the ASCII ``separators``.

    ``data`` holds the concatenated, newline-terminated texts. Text ``i`` starts at byte ``text_offsets[i]`` and
    at word ``offsets[i]``. A null text has no words. ``lower`` lowercases A-Z only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        offsets, data = get_string_buffers(texts)
        terminated_data = np.insert(data, offsets[1:], ord("\n")).tobytes()
        self.data = terminated_data.lower() if lower else terminated_data
        self.text_offsets = offsets + np.arange(len(offsets))
        self.inside = ~self.bytes_among(separators + b"\n")
        boundaries = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def bytes_among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that occur in ``byte_values``."""
        lookup_table = np.zeros(256, bool)
        lookup_table[list(byte_values)] = True
        return np.frombuffer(self.data.translate(lookup_table.tobytes()), bool)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def strings(self) -> pa.Array:
        return as_string_array(
            sizes_to_offsets(self.lengths),
            np.frombuffer(self.data, np.uint8)[self.inside],
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte blocks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_byte_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            value = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return splitmix64_mix(
                value + remaining.astype(np.uint64) * _ROLLING_HASH_BASE
            )

        hashes = hash_byte_blocks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        segment_idx, block_idx = expand_segments((self.lengths[long_words] - 1) // 8)
        word_idx = long_words[segment_idx]
        offset = 8 * (block_idx + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_byte_blocks(
                self.starts[word_idx] + offset, self.lengths[word_idx] - offset
            ),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and 64-bit hash of each sliding window of ``width`` words, in text order.

        Windows never span texts. A text with at least one word but fewer than ``width`` produces a single window.
        """
        # Zero-pad each text so that the hash of a short text does not depend on the next text.
        padded_positions = np.arange(len(self.starts)) + (width - 1) * self.owners
        padded_hashes = np.zeros(
            len(self.starts) + (width - 1) * (len(self.counts) + 1), np.uint64
        )
        padded_hashes[padded_positions] = self.hashes
        combined = np.zeros(len(padded_hashes) - width + 1, np.uint64)
        for step in range(width):
            combined *= _ROLLING_HASH_BASE
            combined += padded_hashes[step : step + len(combined)]
        text_idx, window_idx = expand_segments(
            np.maximum(self.counts - width + 1, self.counts > 0)
        )
        window_starts = self.offsets[text_idx] + window_idx
        return window_starts, splitmix64_mix(combined[padded_positions[window_starts]])


def block_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` words beginning at each index in ``starts``. Use when only a few positions are needed."""
    combined = hashes[starts]
    for step in range(1, width):
        combined = combined * _ROLLING_HASH_BASE + hashes[starts + step]
    return combined
