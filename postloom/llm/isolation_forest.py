"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than inliers."""

from dataclasses import dataclass

import numpy as np


def _average_path_length(n_samples: int) -> float:
    """Return the expected number of splits needed to isolate one of ``n_samples`` inliers."""
    return 2 * sum(1 / k for k in range(2, n_samples + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees as arrays of shape (trees, nodes); node ``i`` has children ``2i + 1`` and ``2i + 2``.

    The forest is trained on inliers only. Each node also stores the range, ``low`` to ``high``, from which its
    ``split`` was sampled. An out-of-range point would have widened that range, and a split in the added interval
    would have isolated it immediately, so path lengths account for that probability. Without this correction, a
    point far outside the training data would score the same as the outermost training point.
    """

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    steps: np.ndarray
    sample_size: int

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        resolution: float,
        n_trees: int = 100,
        sample_size: int = 256,
        seed: int = 0,
    ) -> "IsolationForest":
        """Fit each tree on a random subsample of ``points``, which must have at least two rows.

        Split ranges are padded by ``resolution`` so that smaller differences are not treated as anomalies.
        """
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        n_internal_nodes = (1 << (sample_size - 1).bit_length()) - 1
        shape = (n_trees, 2 * n_internal_nodes + 1)
        forest = cls(
            np.zeros(shape, np.intp), *(np.zeros(shape) for _ in range(4)), sample_size
        )
        forest.high[:] = resolution
        for tree in range(n_trees):
            stack = [(0, points[rng.choice(len(points), sample_size, replace=False)])]
            while stack:
                node, samples = stack.pop()
                if node >= n_internal_nodes or len(samples) <= 1:
                    forest.steps[tree, node] = _average_path_length(len(samples))
                    continue
                feature = rng.integers(points.shape[1])
                values = samples[:, feature]
                low = values.min() - resolution
                high = values.max() + resolution
                split = rng.uniform(low, high)
                idx = tree, node
                (
                    forest.feature[idx],
                    forest.split[idx],
                    forest.low[idx],
                    forest.high[idx],
                ) = (feature, split, low, high)
                forest.steps[idx] = 1
                stack += [
                    (2 * node + 1, samples[values < split]),
                    (2 * node + 2, samples[values >= split]),
                ]
        return forest

    def path_lengths(self, points: np.ndarray) -> np.ndarray:
        """Return the expected number of splits needed to isolate each point, averaged over all trees."""
        n_trees, n_nodes = self.feature.shape
        node = np.zeros((len(points), n_trees), np.intp)
        survival_prob = np.ones(node.shape)
        path_length = np.zeros(node.shape)
        for _ in range(n_nodes.bit_length()):
            flat_idx = node + n_nodes * np.arange(n_trees)
            value = np.take_along_axis(points, self.feature.take(flat_idx), axis=1)
            low = self.low.take(flat_idx)
            high = self.high.take(flat_idx)
            path_length += survival_prob * self.steps.take(flat_idx)
            survival_prob *= (high - low) / (
                np.maximum(high, value) - np.minimum(low, value)
            )
            node = 2 * node + 1 + (value >= self.split.take(flat_idx))
        return path_length.mean(axis=1)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: about 0.5 or lower for inliers, approaching 1 for outliers."""
        return 2 ** (
            -self.path_lengths(points) / _average_path_length(self.sample_size)
        )
