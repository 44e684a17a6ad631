"""Gradient-boosted trees for two classes, and isotonic calibration, small enough to run inside tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2_REGULARIZATION = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """The probabilities of these log-odds."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostingConfig:
    """How to grow an ensemble. Each tree sees a random `share` of the rows and of the features."""

    trees: int
    depth: int
    rate: float = 0.3
    share: float = 0.7
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order: node `n` has the children `2n` and `2n + 1`, and the root is 1."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def mean_of(cls, ensembles: Sequence["BoostedTrees"]) -> "BoostedTrees":
        """The ensemble whose margins are the mean of those of ensembles of one depth."""
        return cls(
            float(np.mean([each.base for each in ensembles])),
            np.concatenate([each.features for each in ensembles]),
            np.concatenate([each.thresholds for each in ensembles]),
            np.concatenate([each.leaves for each in ensembles]) / len(ensembles),
        )

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of class 1 for each row of features."""
        values = rows.astype(np.float32, order="C").ravel()
        row_starts = np.arange(len(rows)) * rows.shape[1]
        margins = np.full(len(rows), self.base)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.ones(len(rows), np.intp)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + (
                    values[row_starts + features[node]] > thresholds[node]
                )
            margins += leaves[node - len(leaves)]
        return margins


def _compute_bin_edges(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Midpoints between quantiles of both classes, so that a rare class is resolved as well as a common one."""
    levels = np.linspace(0, 1, _BINS // 2)
    marks = np.unique(
        [
            np.quantile(values[labels == label], levels, method="nearest")
            for label in (0, 1)
        ]
    )
    return np.pad(
        (marks[:-1] + marks[1:]) / 2,
        (0, _BINS + 1 - len(marks)),
        constant_values=np.inf,
    )


def _compute_split_gains(
    cells: np.ndarray, nodes: int, pulls: np.ndarray, weights: np.ndarray, rising: bool
) -> np.ndarray:
    """For one feature, the gain of splitting each node after each bin."""
    left_pull, left_weight = (
        np.bincount(cells, values, nodes * _BINS).reshape(nodes, _BINS).cumsum(axis=1)
        for values in (pulls, weights)
    )
    pull = left_pull[:, -1:]
    weight = left_weight[:, -1:]
    left = left_pull / (left_weight + _L2_REGULARIZATION)
    right = (pull - left_pull) / (weight - left_weight + _L2_REGULARIZATION)
    gains = (
        left * left_pull
        + right * (pull - left_pull)
        - pull**2 / (weight + _L2_REGULARIZATION)
    )
    return np.where(rising & (right < left), 0, gains)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    boosting: BoostingConfig,
    rising: Sequence[int] = (),
) -> BoostedTrees:
    """Minimise the logistic loss by Newton steps. Splits on the features in `rising` never favour the lower side.

    With no rows or one class there is nothing to split, and every margin is that of the smoothed class share.
    """
    base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)))
    shape = (
        boosting.trees if 0 < labels.sum() < len(labels) else 0,
        1 << boosting.depth,
    )
    model = BoostedTrees(
        base,
        np.zeros(shape, np.intp),
        np.full(shape, np.inf, np.float32),
        np.zeros(shape),
    )
    if not shape[0]:
        return model

    columns = rows.astype(np.float32).T
    edges = np.array(
        [_compute_bin_edges(column, labels) for column in columns], np.float32
    )
    bins = np.array(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(edges, columns)]
    )
    random = np.random.default_rng(boosting.seed)
    margins = np.full(len(rows), base)
    every_row = np.arange(len(rows))
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        seen = np.flatnonzero(random.random(len(rows)) < boosting.share)
        usable = random.permutation(len(bins))[
            : int(np.ceil(boosting.share * len(bins)))
        ]
        chances, seen_bins = sigmoid(margins[seen]), bins[usable].take(seen, axis=1)
        pulls, weights = labels[seen] - chances, chances * (1 - chances)
        place = np.zeros(len(rows), np.intp)
        for nodes in (1 << level for level in range(boosting.depth)):
            first_cell = place[seen] * _BINS
            gains = np.hstack(
                [
                    _compute_split_gains(
                        first_cell + b, nodes, pulls, weights, f in rising
                    )
                    for f, b in zip(usable, seen_bins)
                ]
            )
            choice, last_left = np.divmod(gains.argmax(axis=1), _BINS)
            feature = usable[choice]
            last_left = np.where(gains.max(axis=1) > 1e-6, last_left, _BINS - 1)
            features[nodes : 2 * nodes], thresholds[nodes : 2 * nodes] = (
                feature,
                edges[feature, last_left],
            )
            place = 2 * place + (bins[feature[place], every_row] > last_left[place])
        pull, weight = (
            np.bincount(place[seen], values, len(leaves)) for values in (pulls, weights)
        )
        leaves[:] = boosting.rate * pull / (weight + _L2_REGULARIZATION)
        margins += leaves[place]
    return model


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing, piecewise linear map from margins to probabilities."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Pool adjacent violators. Equal margins are pooled first; with no rows, every probability is 0."""
        distinct, group = np.unique(margins, return_inverse=True)
        pools: list[tuple[float, float, float, float]] = []
        for high, positives, rows in zip(
            distinct, np.bincount(group, labels), np.bincount(group)
        ):
            low = high
            while pools and pools[-1][2] / pools[-1][3] >= positives / rows:
                low, _, more_positives, more_rows = pools.pop()
                positives = positives + more_positives
                rows = rows + more_rows
            pools.append((low, high, positives, rows))
        table = np.array(pools or [(0.0, 0.0, 0.0, 1.0)])
        return cls(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)
