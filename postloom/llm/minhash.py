"""Shingle sets, MinHash LSH bands and packed b-bit signatures."""

import math
from dataclasses import dataclass
from statistics import NormalDist
from typing import ClassVar

import numpy as np
import pyarrow as pa

from postloom.llm.arrays import (
    as_list_array,
    as_string_array,
    dense_ids,
    sizes_to_offsets,
    segment_sums,
    splitmix64_mix,
)
from postloom.llm.texts import Words


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle hashes of each text, stored as one flat array with a set size per text."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        words = Words(texts, lower=True)
        window_starts, hashes = words.windows(width)
        text_indices = words.owners[window_starts]
        # Dense ids are assigned in order of first occurrence, so duplicates never increase the running maximum.
        is_first = (
            np.diff(
                np.maximum.accumulate(
                    dense_ids(hashes + text_indices.astype(np.uint64))
                ),
                prepend=-1,
            )
            > 0
        )
        return cls(
            hashes[is_first], np.bincount(text_indices[is_first], minlength=len(texts))
        )

    def fingerprints(self) -> pa.Array:
        """Return an order-independent 128-bit fingerprint for each set."""
        offsets = sizes_to_offsets(self.sizes)
        sums = np.column_stack(
            [
                segment_sums(self.hashes, offsets),
                segment_sums(splitmix64_mix(self.hashes), offsets),
            ]
        )
        return as_string_array(
            16 * np.arange(len(offsets)), sums.ravel(), pa.large_binary()
        ).cast(pa.binary())


@dataclass(frozen=True)
class MinHasher:
    """Builds sketches for finding sets with a Jaccard similarity of at least ``threshold``.

    A signature stores the lowest ``bits`` bits of each of the ``permutations`` MinHash values. It is packed into
    bit planes, 64 values per word, so comparing two signatures takes only a few XORs and popcounts.
    """

    threshold: float
    permutations: int
    bits: int
    miss_chance: float

    SKETCH: ClassVar[str] = (
        "n_shingles long, fingerprint binary, buckets array<long>, signature array<long>"
    )

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or not 1 <= self.bits <= 32
            or self.permutations < 64
            or self.permutations % 64
        ):
            raise ValueError(
                "MinHash needs a threshold in (0, 1], 1 to 32 bits and a multiple of 64 permutations"
            )

    @property
    def band_rows(self) -> int:
        """The maximum rows per LSH band that keep the false negative rate at the threshold within ``miss_chance``."""

        def meets_recall_target(rows: int) -> bool:
            return (1 - self.threshold**rows) ** (
                self.permutations // rows
            ) <= self.miss_chance

        return max(
            filter(meets_recall_target, range(1, self.permutations + 1)), default=1
        )

    @property
    def least_estimate(self) -> float:
        """A high-probability lower bound on the estimated similarity of two sets at the threshold."""
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        stddev = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        # Allow one extra standard deviation, because the binomial's lower tail is heavier than the normal's.
        return self.threshold + (NormalDist().inv_cdf(self.miss_chance) - 1) * stddev

    def _minima(self, sets: ShingleSets) -> np.ndarray:
        """Compute one row of MinHash values per set. Multiplying by an odd number permutes the 32-bit values."""
        factors = splitmix64_mix(
            np.arange(1, self.permutations + 1, dtype=np.uint64)
        ).astype(np.uint32) | np.uint32(1)
        values = sets.hashes.astype(np.uint32)
        permuted = np.empty_like(values)
        starts = sizes_to_offsets(sets.sizes)[:-1][sets.sizes > 0]
        columns = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in factors
        ]
        minhashes = np.zeros((len(sets.sizes), self.permutations), np.uint64)
        minhashes[sets.sizes > 0] = np.column_stack(columns)
        # A product's low bits depend only on the shingle's low bits, so mix them to make them vary by permutation.
        return splitmix64_mix(
            minhashes + (np.arange(self.permutations, dtype=np.uint64) << np.uint64(32))
        )

    def sketch(self, sets: ShingleSets) -> pa.StructArray:
        minhashes = self._minima(sets)
        n_sets = len(sets.sizes)
        band_rows = self.band_rows
        n_bands = self.permutations // band_rows
        buckets = (
            minhashes[:, : n_bands * band_rows]
            .reshape(n_sets, n_bands, band_rows)
            .sum(axis=2)
        )
        bit_planes = (
            minhashes[:, None, :] >> np.arange(self.bits, dtype=np.uint64)[:, None]
        ) & np.uint64(1)
        signatures = np.packbits(bit_planes.astype(bool)).view(np.int64)
        fields = {
            "n_shingles": sets.sizes,
            "fingerprint": sets.fingerprints(),
            "buckets": as_list_array(
                n_bands * np.arange(n_sets + 1), buckets.ravel().view(np.int64)
            ),
            "signature": as_list_array(
                self.bits * self.permutations // 64 * np.arange(n_sets + 1), signatures
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def estimates(self, signatures: pa.ListArray) -> np.ndarray:
        """Estimate pairwise Jaccard similarities from signatures, correcting for random b-bit collisions."""
        n_sets = len(signatures)
        packed = (
            signatures.flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(n_sets, self.bits, self.permutations // 64)
        )
        mismatches = np.zeros((n_sets, n_sets), np.int32)
        for bit_planes in packed.transpose(2, 1, 0):
            mismatches += np.bitwise_count(
                np.bitwise_or.reduce(bit_planes[:, :, None] ^ bit_planes[:, None, :])
            )
        collision_prob = 2.0**-self.bits
        return (1 - mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )
