"""Gradient-boosted trees with isotonic calibration, for a sample of dense features that fits in memory.

Trees are fitted with Newton steps on the logistic loss and histogram-based split finding (Friedman, 2001; Chen and
Guestrin, 2016). A fitted model is a few small arrays, so it can score texts in the task that computes their features.
"""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 64
_TREE_DEPTH = 2
_LEARNING_RATE = 0.25
_L2_REGULARIZATION = 1.0
_FEATURE_FRACTION = 0.4
_NUM_FOLDS = 5


class TreeEnsemble(NamedTuple):
    """Complete binary trees, stored one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        tree_ids = np.arange(len(self.leaves))
        nodes = np.zeros((len(samples), len(tree_ids)), np.int64)
        for _ in range(_TREE_DEPTH):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - self.features.shape[1]].sum(axis=1)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, evenly subsampled if needed and padded with infinity."""
    distinct = np.unique(values).astype(float)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= _NUM_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _NUM_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree on binned features, given one feature per row of ``bins``.

    Returns each node's split feature, each node's split bin (the last bin sent left) and each sample's leaf index.
    """
    nodes, splits = np.zeros(len(residuals), np.int64), []
    for depth in range(_TREE_DEPTH):
        hist_indices = [nodes * _NUM_BINS + feature for feature in bins]
        cum_residual, cum_hessian = (
            np.stack(
                [
                    np.bincount(idx, weights, _NUM_BINS << depth).reshape(-1, _NUM_BINS)
                    for idx in hist_indices
                ],
                1,
            ).cumsum(2)
            for weights in (residuals, hessians)
        )
        left_gain = cum_residual**2 / (cum_hessian + _L2_REGULARIZATION)
        right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
            cum_hessian[..., -1:] - cum_hessian + _L2_REGULARIZATION
        )
        feature, split_bin = np.divmod(
            (left_gain + right_gain).reshape(2**depth, -1).argmax(axis=1), _NUM_BINS
        )
        splits.append(np.stack((feature, split_bin)))
        nodes = 2 * nodes + (
            bins[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
        )
    return *np.concatenate(splits, axis=1), nodes


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, num_trees: int, seed: int = 0
) -> TreeEnsemble:
    """Fit ``num_trees`` trees, each on a random feature subset. Their sum estimates the log odds of label 1.

    Ties in split gain are broken by the lowest column index.
    """
    rng = np.random.default_rng(seed)
    edges = np.stack([_compute_bin_edges(column) for column in samples.T])
    bins = np.stack(
        [
            np.searchsorted(col_edges, column).astype(np.uint8)
            for col_edges, column in zip(edges, samples.T)
        ]
    )
    prior = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    margins, trees = np.full(len(labels), prior), []
    for _ in range(num_trees):
        probs = 1 / (1 + np.exp(-margins))
        residuals, hessians = labels - probs, probs * (1 - probs)
        feature_subset = np.sort(
            rng.permutation(len(bins))[: max(2, int(_FEATURE_FRACTION * len(bins)))]
        )
        features, split_bins, leaf_ids = _grow_tree(
            bins[feature_subset], residuals, hessians
        )
        residual_sum, hessian_sum = (
            np.bincount(leaf_ids, weights, 2**_TREE_DEPTH)
            for weights in (residuals, hessians)
        )
        leaf_values = _LEARNING_RATE * residual_sum / (hessian_sum + _L2_REGULARIZATION)
        margins += leaf_values[leaf_ids]
        trees.append(
            (
                feature_subset[features],
                edges[feature_subset[features], split_bins],
                leaf_values + prior / num_trees,
            )
        )
    return TreeEnsemble(*map(np.stack, zip(*trees)))


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm and return points for ``np.interp``."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    pools = []
    for score, positives, count in zip(
        unique_scores, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        min_score = score
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            min_score, _, prev_positives, prev_count = pools.pop()
            positives = positives + prev_positives
            count = count + prev_count
        pools.append((min_score, score, positives, count))
    pool_stats = np.array(pools or [(0.0, 0.0, 0.0, 1.0)])
    return pool_stats[:, :2].ravel(), np.repeat(pool_stats[:, 2] / pool_stats[:, 3], 2)


class CalibratedTrees(NamedTuple):
    """One ensemble per fold, with the mean margin mapped to a probability by a calibration curve fitted out of fold."""

    ensembles: list[TreeEnsemble]
    curve: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, trees: int
    ) -> "CalibratedTrees":
        """Fit and calibrate the model. It always predicts the label for single-class data, and zero for empty data."""
        folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
        ensembles, oof_margins = [], np.zeros(len(labels))
        for fold in range(_NUM_FOLDS):
            ensembles.append(
                fit_trees(
                    samples[folds != fold], labels[folds != fold], trees, seed=fold
                )
            )
            oof_margins[folds == fold] = ensembles[-1].margins(samples[folds == fold])
        return cls(ensembles, fit_isotonic(oof_margins, labels))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return np.interp(
            np.mean([ensemble.margins(samples) for ensemble in self.ensembles], axis=0),
            *self.curve,
        )
