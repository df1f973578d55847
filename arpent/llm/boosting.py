"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Forest:
    """Ensemble of complete binary trees, one per array row, whose leaf values sum to log-odds.

    The children of node n are 2n + 1 and 2n + 2. A sample goes right if its `feature` value exceeds
    the `threshold`. A node that does not split has an infinite threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float
    n_examples: int

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorized over all samples and trees."""
        n_trees, n_internal = self.feature.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            value = np.take_along_axis(samples, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (value > self.threshold[tree, node])
        return sigmoid(self.base + self.leaf[tree, node - n_internal].sum(axis=1))


@dataclass(frozen=True)
class BoostingTrainer:
    """Gradient boosting trainer that minimizes logistic loss.

    A split must reduce the loss by more than `min_gain` and leave at least `min_leaf_rows` samples
    in each child, which limits overfitting to noisy labels.
    """

    n_trees: int = 40
    depth: int = 4
    learning_rate: float = 0.25
    n_bins: int = 64
    ridge: float = 1.0
    min_gain: float = 4.0
    min_leaf_rows: int = 3

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Grow the trees level by level from gradient histograms of the binned features."""
        edges = np.array([self._bin_edges(values) for values in samples.T])
        bins = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
        n_leaves = 1 << self.depth
        sample_idx = np.arange(len(samples))
        feature = np.zeros((self.n_trees, n_leaves - 1), np.intp)
        threshold = np.zeros(feature.shape)
        leaf = np.zeros((self.n_trees, n_leaves))
        base_margin = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        margins = np.full(len(samples), base_margin)
        for tree in range(self.n_trees):
            probs = sigmoid(margins)
            gradients, hessians = probs - labels, probs * (1 - probs)
            node = np.zeros(len(samples), np.intp)
            for n_nodes in (1 << level for level in range(self.depth)):
                split_feature, split_bin = self._best_splits(
                    bins, node, n_nodes, gradients, hessians
                )
                level = slice(n_nodes - 1, 2 * n_nodes - 1)
                feature[tree, level], threshold[tree, level] = (
                    split_feature,
                    edges[split_feature, split_bin],
                )
                node = 2 * node + (
                    bins[split_feature[node], sample_idx] > split_bin[node]
                )
            grad_sums, hess_sums = (
                np.bincount(node, x, n_leaves) for x in (gradients, hessians)
            )
            leaf[tree] = -self.learning_rate * grad_sums / (hess_sums + self.ridge)
            margins += leaf[tree, node]
        return Forest(feature, threshold, leaf, base_margin, len(samples))

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Compute upper bin edges as midpoints, half at quantiles and half at the widest gaps.

        Quantile binning alone would merge a small cluster of outliers with the distribution's tail.
        """
        values = np.sort(values)
        gaps, half = np.diff(values), self.n_bins // 2
        gap_idx = np.union1d(
            len(gaps) * np.arange(1, half) // half, np.argsort(gaps)[-half:]
        )
        gap_idx = gap_idx[gap_idx < len(gaps)]
        edges = np.unique(values[gap_idx] + gaps[gap_idx] / 2)
        return np.pad(edges, (0, self.n_bins - len(edges)), constant_values=np.inf)

    def _best_splits(
        self,
        bins: np.ndarray,
        node: np.ndarray,
        n_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's best split feature and the last bin assigned to its left child.

        All bins go left if no split has a gain above `min_gain`.
        """
        histogram_idx = node * self.n_bins + bins

        def build_cumulative_histogram(weights: np.ndarray | None) -> np.ndarray:
            sums = np.array(
                [
                    np.bincount(idx, weights, n_nodes * self.n_bins)
                    for idx in histogram_idx
                ]
            )
            return sums.reshape(len(bins), n_nodes, -1).swapaxes(0, 1).cumsum(axis=2)

        def loss_reduction(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + self.ridge) / 2

        left = np.array(
            [
                build_cumulative_histogram(weights)
                for weights in (gradients, hessians, None)
            ]
        )
        total = left[..., -1:]
        gain = (
            loss_reduction(left) + loss_reduction(total - left) - loss_reduction(total)
        )
        gain[np.minimum(left[2], total[2] - left[2]) < self.min_leaf_rows] = 0
        gain = gain.reshape(n_nodes, -1)
        split_feature, split_bin = np.divmod(gain.argmax(axis=1), self.n_bins)
        return split_feature, np.where(
            gain.max(axis=1) > self.min_gain, split_bin, self.n_bins - 1
        )
