"""Wu-Manber multi-pattern search (Wu and Manber, 1994), applied to words instead of characters."""

import numpy as np
import pyarrow.compute as pc

from postloom.llm.arrays import expand_segments, sizes_to_offsets, segment_sums
from postloom.llm.texts import Words, block_hashes

BLOCK_WORDS = 3
LANE_WORDS = 128
SLOTS_PER_BLOCK = 16


class WuManber:
    """Multi-pattern matcher. Each pattern is a span of ``source``, starting at ``first`` with ``lengths`` words.

    A window the length of the shortest pattern slides over the text. Looking up its suffix block in the shift
    table gives the distance it can advance without skipping a match. When the shift is zero, the hash bucket
    for that suffix block holds the candidate patterns, sorted by prefix hash.
    """

    def __init__(self, source: Words, first: np.ndarray, lengths: np.ndarray):
        self.words = source.strings
        self.first = first
        self.lengths = lengths
        self.frame = int(lengths.min())
        self.block = min(BLOCK_WORDS, (self.frame + 1) // 2)
        max_offset = self.frame - self.block

        num_blocks = min(len(first) * (max_offset + 1), len(source.starts))
        self.shifts = np.full(
            1 << (SLOTS_PER_BLOCK * num_blocks).bit_length(),
            max_offset + 1,
            np.min_scalar_type(max_offset + 1),
        )
        for offset in range(max_offset + 1):
            self.shifts[self._slots(source.hashes, first + offset)] = (
                max_offset - offset
            )

        keys = self._bucket_keys(source.hashes, first)
        self.bucketed = np.argsort(keys)
        self.keys = keys[self.bucketed]

    def _slots(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return block_hashes(hashes, starts, self.block).view(np.int64) & (
            len(self.shifts) - 1
        )

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the suffix hash (high 32 bits, to keep buckets contiguous) and prefix hash (low 32 bits) into keys."""
        suffix = block_hashes(hashes, starts + self.frame - self.block, self.block)
        prefix = block_hashes(hashes, starts, max(self.frame - self.block, 1))
        return (suffix << np.uint64(32)) | (prefix >> np.uint64(32))

    def _stops(self, text: Words) -> np.ndarray:
        """Return the window positions with a zero shift. The text is split into lanes to vectorize the scan."""
        num_positions = len(text.starts) - self.frame + 1
        window_starts = np.arange(0, num_positions, LANE_WORDS)
        lane_ends = np.minimum(window_starts + LANE_WORDS, num_positions)
        candidate_starts = [window_starts[:0]]
        while len(window_starts):
            shifts = self.shifts[
                self._slots(text.hashes, window_starts + self.frame - self.block)
            ]
            candidate_starts.append(window_starts[shifts == 0])
            window_starts = window_starts + np.maximum(shifts, 1)
            active = window_starts < lane_ends
            window_starts = window_starts[active]
            lane_ends = lane_ends[active]
        return np.concatenate(candidate_starts)

    def search(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of every match within a single text, including overlaps."""
        window_starts = self._stops(text)
        keys = self._bucket_keys(text.hashes, window_starts)
        lower_bounds = np.searchsorted(self.keys, keys)
        window_idx, key_offsets = expand_segments(
            np.searchsorted(self.keys, keys, "right") - lower_bounds
        )
        starts = window_starts[window_idx]
        pattern_idx = self.bucketed[lower_bounds[window_idx] + key_offsets]
        in_bounds = (
            starts + self.lengths[pattern_idx] <= text.offsets[text.owners[starts] + 1]
        )
        starts = starts[in_bounds]
        pattern_idx = pattern_idx[in_bounds]

        candidate_idx, word_offsets = expand_segments(self.lengths[pattern_idx])
        actual = text.strings.take(starts[candidate_idx] + word_offsets)
        expected = self.words.take(
            self.first[pattern_idx[candidate_idx]] + word_offsets
        )
        mismatches = pc.not_equal(actual, expected).to_numpy(zero_copy_only=False)
        is_match = (
            segment_sums(mismatches, sizes_to_offsets(self.lengths[pattern_idx])) == 0
        )
        return starts[is_match], pattern_idx[is_match]
