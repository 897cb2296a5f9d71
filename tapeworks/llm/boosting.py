"""Gradient-boosted decision trees with calibrated probabilities, over binned integer features.

Training needs only aggregates whose size is independent of the number of examples. On Spark the examples
therefore stay on the executors, and each tree level takes one pass over the data.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row

from tapeworks.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

FEATURE_BINS = 64
_L2_REGULARIZATION = 1.0
# Multiples of this step sum without rounding error, so ties between splits do not depend on partitioning.
_GRADIENT_QUANTIZATION_STEP = 2.0**-20
_BLOCK_ROWS = 50_000
_REDUCE_FAN_IN = 64

# Features, labels, counts and current ensemble margins for a batch of examples.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# A tree's splits by level: each node's feature index and threshold. Values <= the threshold go left.
Levels = list[tuple[np.ndarray, np.ndarray]]
Trees = tuple[tuple[Levels, np.ndarray], ...]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _assign_nodes(features: np.ndarray, levels: Levels) -> np.ndarray:
    row_indices = np.arange(len(features))
    nodes = np.zeros(len(features), np.int64)
    for split_features, thresholds in levels:
        nodes = 2 * nodes + (
            features[row_indices, split_features[nodes]] > thresholds[nodes]
        )
    return nodes


def _predict_margins(features: np.ndarray, trees: Trees) -> np.ndarray:
    return sum(
        (leaves[_assign_nodes(features, levels)] for levels, leaves in trees),
        np.zeros(len(features)),
    )


def _add_margins(trees: Trees, block: Block) -> Block:
    features, labels, counts, margins = block
    return features, labels, counts, margins + _predict_margins(features, trees)


def _build_gradient_histograms(levels: Levels, block: Block) -> np.ndarray:
    """Sum the loss gradients and Hessians by node, feature and bin, for the nodes directly below ``levels``."""
    features, labels, counts, margins = block
    probs = sigmoid(margins)
    bin_offsets = _assign_nodes(features, levels) * FEATURE_BINS
    grad_hess = (
        np.rint(
            np.stack([probs - labels, probs * (1 - probs)])
            / _GRADIENT_QUANTIZATION_STEP
        )
        * _GRADIENT_QUANTIZATION_STEP
        * counts
    )
    histograms = np.zeros((2, 2 ** len(levels), features.shape[1], FEATURE_BINS))
    for feature_index, values in enumerate(features.T):
        bins = bin_offsets + values
        for hist, weights in zip(histograms, grad_hess):
            hist[:, feature_index] = np.bincount(
                bins, weights, len(hist) * FEATURE_BINS
            ).reshape(len(hist), -1)
    return histograms


def _find_best_splits(
    histograms: np.ndarray,
) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Return the highest-gain split for each node in a level, and the Newton step for each child."""
    left_sums = histograms.cumsum(axis=3)
    gradient, hessian = np.stack([left_sums, left_sums[..., -1:] - left_sums], axis=-1)
    steps = -gradient / (hessian + _L2_REGULARIZATION)
    n_nodes = len(gradient)
    split_features, thresholds = np.divmod(
        (gradient * steps).sum(axis=-1).reshape(n_nodes, -1).argmin(axis=1),
        FEATURE_BINS,
    )
    return (split_features, thresholds), steps[
        np.arange(n_nodes), split_features, thresholds
    ].ravel()


def _class_counts(block: Block) -> np.ndarray:
    _, labels, counts, _ = block
    return np.bincount(labels, counts, 2)


def _calibration_hessian_and_gradient(
    line: np.ndarray, targets: tuple[float, float], block: Block
) -> np.ndarray:
    """Return the calibration loss Hessian (first two columns) and gradient (third) at ``line``: slope, intercept."""
    _, labels, counts, margins = block
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    probs = sigmoid(inputs @ line)
    weighted_inputs = inputs.T * counts
    errors = probs - np.where(labels, *targets)
    return np.column_stack(
        [(weighted_inputs * probs * (1 - probs)) @ inputs, weighted_inputs @ errors]
    )


class ArrayExamples:
    """Examples held in local NumPy arrays."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self._block = features, labels, np.ones(len(labels)), np.zeros(len(labels))

    def total(self, statistic: Callable[[Block], np.ndarray]) -> np.ndarray:
        return statistic(self._block)

    def add_margins(self, trees: Trees) -> None:
        self._block = _add_margins(trees, self._block)


class SparkExamples:
    """Examples cached in blocks on the executors. Lineage is preserved, so lost blocks are recomputed."""

    def __init__(self, blocks: RDD):
        self._blocks = self._previous = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._depth = 1 if blocks.getNumPartitions() <= _REDUCE_FAN_IN else 2

    def total(self, statistic: Callable[[Block], np.ndarray]) -> np.ndarray:
        return self._blocks.map(statistic).treeReduce(np.add, self._depth)

    def add_margins(self, trees: Trees) -> None:
        if self._previous is not self._blocks:
            self._previous.unpersist()
        self._previous = self._blocks
        self._blocks = self._blocks.map(partial(_add_margins, trees)).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    def release(self) -> None:
        self._previous.unpersist()
        self._blocks.unpersist()


Examples = ArrayExamples | SparkExamples


def _blocks(width: int, rows: Iterator[Row]) -> Iterator[Block]:
    while batch := list(itertools.islice(rows, _BLOCK_ROWS)):
        features, labels, counts = zip(*batch)
        matrix = np.asfortranarray(
            np.frombuffer(b"".join(features), np.uint8).reshape(-1, width)
        )
        yield matrix, np.array(labels), np.array(counts, float), np.zeros(len(batch))


@contextmanager
def spread_examples(rows: DataFrame, width: int) -> Iterator[Examples]:
    """Distribute rows of ``features`` (``width`` bytes), ``label`` and ``count`` for a single fit or calibration."""
    n_rows = rows.count()
    if not n_rows:
        yield ArrayExamples(np.zeros((0, width), np.uint8), np.zeros(0, bool))
        return
    n_partitions = min(
        n_rows // _BLOCK_ROWS + 1, rows.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned = rows.select("features", "label", "count").repartition(n_partitions)
    examples = SparkExamples(repartitioned.rdd.mapPartitions(partial(_blocks, width)))
    try:
        yield examples
    finally:
        examples.release()


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, each stored as its per-level splits and leaf values."""

    trees: Trees
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit_on(
        cls,
        examples: Examples,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting on log loss. Features must be integers in ``[0, FEATURE_BINS)``."""
        ensemble = ()
        for _ in range(trees):
            levels = []
            for _ in range(depth):
                splits, steps = _find_best_splits(
                    examples.total(partial(_build_gradient_histograms, levels))
                )
                levels.append(splits)
            ensemble += ((levels, learning_rate * steps),)
            examples.add_margins(ensemble[-1:])
        return cls(ensemble)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit on in-memory arrays; see ``fit_on``."""
        return cls.fit_on(ArrayExamples(features, labels), trees, depth, learning_rate)

    def calibrated_on(self, examples: Examples) -> "BoostedTrees":
        """Return a calibrated copy of the model by fitting a sigmoid to held-out margins (Platt, 1999)."""
        examples.add_margins(self.trees)
        negatives, positives = examples.total(_class_counts)
        targets = (positives + 1) / (positives + 2), 1 / (negatives + 2)
        coefficients = np.zeros(2)
        for _ in range(25):
            newton_system = examples.total(
                partial(_calibration_hessian_and_gradient, coefficients, targets)
            )
            coefficients -= np.linalg.solve(
                newton_system[:, :2] + 1e-3 * np.eye(2), newton_system[:, 2]
            )
        return replace(self, slope=float(coefficients[0]), shift=float(coefficients[1]))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Calibrate on in-memory arrays; see ``calibrated_on``."""
        return self.calibrated_on(ArrayExamples(features, labels))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * _predict_margins(features, self.trees) + self.shift)
