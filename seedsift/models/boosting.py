"""Gradient-boosted trees for multiclass log loss (Spark ML only supports binary classification).

The binned rows, their margins, and each epoch's gradients and Hessians stay on the executors. For
every tree level, one tree aggregation sums the gradients and Hessians by class, node, feature and
bin. The best splits are selected from these fixed-size histograms.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seedsift.models.base import (
    EpochLoss,
    Fit,
    Learner,
    Model,
    TrainingSet,
    votes_to_predictions,
)
from seedsift.models.passes import Block, TrainingBlockCache, epoch_loss, loss_sums
from seedsift.operators.points import (
    assemble_points,
    from_matrix,
    gather,
    map_points,
    to_bins,
)
from seedsift.operators.quantiles import column_quantiles
from seedsift.runtime import run_in_parallel
from seedsift.schema import SEED

# Sentinel threshold that no bin exceeds, so all rows go to the left child.
_NO_SPLIT = 127
_MAX_DEPTH = 8
_MIN_GAIN = 1e-5
# Quantization step. Sums and differences of its multiples are exact in any order, and float32
# represents every multiple up to 1.
_RESOLUTION = 2.0**-24
_EPOCHS_PER_CHECKPOINT = 10
# Rows sampled per training set to estimate the smaller child of a split. Does not affect the sums.
_SAMPLE_ROWS = 512


class Trees(NamedTuple):
    """Perfect binary trees stored one per array row, with one tree per class per epoch.

    Node 1 is the root, and node ``i`` has the children ``2i`` and ``2i + 1``. Rows in bins above
    the threshold go right. ``values`` holds the leaf values below the last split level.
    """

    feature: np.ndarray
    threshold: np.ndarray
    values: np.ndarray

    @classmethod
    def joined(cls, epochs: Sequence[Self]) -> Self:
        return cls(*map(np.concatenate, zip(*epochs, strict=True)))

    def places(self, bins: np.ndarray, depth: int) -> Iterator[np.ndarray]:
        """Yield, per tree, the node position at ``depth`` reached by each column of ``bins``.

        Vectorized comparisons at every node are much faster than row-by-row traversal.
        """
        width = 2**depth
        for feature, threshold in zip(self.feature, self.threshold.astype(np.int8)):
            goes_right = (bins[feature[:width]] > threshold[:width, None]).view(
                np.uint8
            )
            positions = goes_right[width // 2 :]
            while node_count := len(positions) // 2:
                left = positions[::2]
                positions = positions[1::2] - positions[::2]
                positions += width // (2 * node_count)
                positions *= goes_right[node_count : 2 * node_count]
                positions += left
            yield positions[0]

    def leaves(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per tree, the leaf index reached by each column of ``bins``.

        Many trees share split conditions, so each is evaluated once and stored as a row bitmask.
        """
        depth = self.values.shape[1].bit_length() - 1
        stride = _NO_SPLIT + 1
        split_keys, split_indices = np.unique(
            self.feature * np.intp(stride) + self.threshold, return_inverse=True
        )
        bitmasks = np.array(
            [
                np.packbits(bins[key // stride] > key % stride)
                for key in split_keys.tolist()
            ]
        )
        # This order puts the root's left subtree at even indices and its right at odd indices.
        order = [0, *(int(f"1{bin(node)[:2:-1]}", 2) for node in range(1, 2**depth))]
        for tree_splits in split_indices[:, order]:
            right = gather(bitmasks, tree_splits, axis=0)
            leaves = np.zeros(bins.shape[1], np.uint8)
            for _ in range(depth):
                leaves += leaves + np.unpackbits(right[1], count=len(leaves))
                right = right[::2] ^ ((right[::2] ^ right[1::2]) & right[1])
            yield leaves

    def margins(self, bins: np.ndarray, class_count: int) -> np.ndarray:
        """Sum the leaf values per class and row."""
        margins = np.zeros((class_count, bins.shape[1]))
        for tree, leaves in enumerate(self.leaves(bins)):
            margins[tree % class_count] += gather(self.values[tree], leaves)
        return margins


class _Level(NamedTuple):
    """State of the partially built trees needed to aggregate one level's histograms."""

    growing: Trees
    depth: int
    counted: np.ndarray


class _Gradients(NamedTuple):
    """Per-block epoch inputs: loss sums and the training rows' bins, gradients and Hessians.

    ``terms`` has a row per class, with zeros for rows not sampled for that class's tree. Gradients
    are the real parts and Hessians the imaginary parts, so one addition accumulates both.
    """

    losses: np.ndarray
    x: np.ndarray
    terms: np.ndarray


@dataclass
class _TrainingState:
    """Training progress, binned row sample and random generator for one training set."""

    gains: np.ndarray
    probe: np.ndarray
    random: np.random.Generator
    finished: list[Trees] = field(default_factory=list)
    losses: list[EpochLoss] = field(default_factory=list)


@dataclass(frozen=True)
class BoostedTreesModel(Model):
    """Fitted boosted trees. Safe to broadcast, since size depends only on the hyperparameters."""

    edges: np.ndarray
    trees: Trees
    class_count: int

    def predict(self, rows: DataFrame, key: str = "row_id") -> DataFrame:
        edges, class_count = self.edges, self.class_count
        points_df = assemble_points(rows, self.features)
        broadcast_trees = rows.sparkSession.sparkContext.broadcast(self.trees)

        def predict_batch(x: np.ndarray) -> pa.Array:
            margins = broadcast_trees.value.margins(to_bins(x.T, edges), class_count)
            return from_matrix(_softmax(margins).T)

        return votes_to_predictions(
            map_points(points_df, "votes", "array<double>", predict_batch), class_count
        )

    def save(self, folder: str) -> dict:
        trees = [column.tolist() for column in self.trees]
        return {
            "edges": self.edges.tolist(),
            "trees": trees,
            "class_count": self.class_count,
        }

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: tuple[str, ...], saved: dict
    ) -> Self:
        trees = Trees(*map(np.array, saved["trees"]))
        return cls(features, np.array(saved["edges"]), trees, saved["class_count"])


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Second-order boosting as in Chen and Guestrin (KDD 2016). An epoch adds a tree per class."""

    epochs: int = 220
    depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.9
    feature_share: float = 0.9
    l2: float = 1.0
    min_leaf_hessian: float = 1.0
    bins: int = 64
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 2 <= self.bins <= _NO_SPLIT + 1:
            raise ValueError(
                f"The number of bins must lie within 2..128, not {self.bins}"
            )
        if not 1 <= self.depth <= _MAX_DEPTH:
            raise ValueError(
                f"The depth must lie within 1..{_MAX_DEPTH}, not {self.depth}"
            )

    def fit(self, data: TrainingSet) -> BoostedTreesModel:
        return self.fit_all([data])[0].model

    def fit_all(self, training_sets: Sequence[TrainingSet]) -> list[Fit]:
        """Fit all training sets in shared passes, reporting the task time spent on each set."""
        class_count = training_sets[0].class_count
        edges = run_in_parallel(
            training_sets[0].rows.sparkSession, self._bin_edges, training_sets
        )

        def initialize_block(set_edges: np.ndarray, block: Block) -> Block:
            margins = np.zeros((class_count, len(block.labels)))
            return block._replace(x=to_bins(block.x, set_edges), margins=margins)

        with TrainingBlockCache(training_sets) as cache:
            cache.rewrite(dict(enumerate(edges)), initialize_block)
            samples = cache.blocks.mapValues(_sample_block).reduceByKeyLocally(
                lambda first, _: first
            )
            states = {
                set_id: _TrainingState(
                    np.zeros(len(set_edges)),
                    samples[set_id],
                    np.random.default_rng(self.seed),
                )
                for set_id, set_edges in enumerate(edges)
            }
            for epoch in range(1, self.epochs + 1):
                self._add_epoch(cache, states, class_count)
                latest_trees = {
                    set_id: state.finished[-1] for set_id, state in states.items()
                }
                cache.rewrite(
                    latest_trees, _update_margins, epoch % _EPOCHS_PER_CHECKPOINT == 0
                )
            for set_id, sums in cache.sum(dict.fromkeys(states), _losses).items():
                states[set_id].losses.append(epoch_loss(self.epochs, sums))

        def build_model(set_id: int, state: _TrainingState) -> BoostedTreesModel:
            trees = Trees.joined(state.finished)
            metrics = {"losses": state.losses, "gains": state.gains}
            return BoostedTreesModel(
                training_sets[set_id].features,
                edges[set_id],
                trees,
                class_count,
                **metrics,
            )

        return [
            Fit(build_model(set_id, state), cache.seconds[set_id])
            for set_id, state in states.items()
        ]

    def _bin_edges(self, data: TrainingSet) -> np.ndarray:
        """Compute candidate thresholds as evenly spaced quantiles of all training rows."""
        probabilities = [i / self.bins for i in range(1, self.bins)]
        return np.array(column_quantiles(data.rows, data.features, probabilities))

    def _add_epoch(
        self,
        cache: TrainingBlockCache,
        states: dict[int, _TrainingState],
        class_count: int,
    ) -> None:
        """Fit one tree per class and training set to the current gradients, one pass per level."""
        shape = (class_count, 2**self.depth)
        feature_masks = {}
        salts = {}
        levels = {}
        parents = {}
        for set_id, state in states.items():
            features = np.tile(np.arange(len(state.gains)), (class_count, 1))
            ranks = state.random.permuted(features, axis=1)
            feature_masks[set_id] = ranks < max(
                1, int(self.feature_share * len(state.gains))
            )
            salts[set_id] = (
                state.random.integers(2**32, size=class_count, dtype=np.uint32) | 1
            )
            trees = Trees(
                np.zeros(shape, np.int16),
                np.full(shape, _NO_SPLIT, np.int8),
                np.zeros(shape),
            )
            levels[set_id] = _Level(trees, 0, np.ones((class_count, 1), bool))
            state.finished.append(trees)

        cache.derive(salts, self._gradients)
        while levels:
            for set_id, (sums,) in cache.sum(levels, self._measure).items():
                level, state = levels.pop(set_id), states[set_id]
                if level.depth == 0 and len(state.finished) > 1:
                    state.losses.append(
                        epoch_loss(len(state.losses) + 1, sums[:4].real.reshape(2, 2))
                    )
                cumulative_sums = (
                    sums[4:].reshape(-1, len(state.gains), self.bins).cumsum(axis=-1)
                )
                nodes, histograms = _derive_sibling_histograms(
                    level, cumulative_sums, parents.get(set_id)
                )
                split_indices, aggregate_mask = self._split(
                    level, nodes, histograms, feature_masks[set_id], state
                )
                if len(split_indices) and level.depth + 1 < self.depth:
                    levels[set_id] = level._replace(
                        depth=level.depth + 1, counted=aggregate_mask
                    )
                    parents[set_id] = histograms[split_indices]

    def _gradients(self, row_salts: np.ndarray, block: Block) -> _Gradients:
        probabilities = _softmax(block.margins)
        train_slice = slice(block.train_count)
        hashes = block.hashes[train_slice].astype(np.uint32)
        labels = block.labels[train_slice]
        grad_hess = np.empty((len(probabilities), block.train_count), np.complex64)
        for k, prob in enumerate(probabilities[:, train_slice]):
            is_sampled = hashes * row_salts[k] <= np.uint32(
                self.row_share * (2**32 - 1)
            )
            scale = is_sampled * _RESOLUTION
            grad_hess[k].real = (
                np.rint((prob - (labels == k)) * (1 / _RESOLUTION)) * scale
            )
            grad_hess[k].imag = np.rint(prob * (1 - prob) * (2 / _RESOLUTION)) * scale
        return _Gradients(
            loss_sums(block, probabilities), block.x[:, train_slice].copy(), grad_hess
        )

    def _measure(self, level: _Level, rows: _Gradients) -> np.ndarray:
        """Return loss sums, then gradient and Hessian sums per selected node, feature and bin."""
        sums = np.zeros(4 + level.counted.sum() * len(rows.x) * self.bins, complex)
        sums[:4] = rows.losses.ravel()
        histograms = sums[4:].reshape(-1, len(rows.x), self.bins)
        if level.depth == 0:
            _accumulate_root_histograms(rows, histograms)
        else:
            _accumulate_node_histograms(level, rows, histograms)
        return sums[None]

    def _split(
        self,
        level: _Level,
        nodes: np.ndarray,
        histograms: np.ndarray,
        feature_mask: np.ndarray,
        state: _TrainingState,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each active node's best split to its tree and add the gain to ``state``.

        ``histograms`` are cumulative. Returns the indices of the split nodes and a mask of the
        nodes to aggregate at the next level: the child of each split estimated to have fewer rows.
        """
        trees, width = level.growing, 2**level.depth
        tree_ids, positions = np.divmod(nodes, width)
        left, totals = histograms, histograms[:, 0, -1]
        right = totals[:, None, None] - left
        is_valid = np.minimum(left.imag, right.imag) >= self.min_leaf_hessian
        is_valid &= feature_mask[tree_ids, :, None]
        scores = ((self._score(left) + self._score(right)) * is_valid).reshape(
            len(nodes), -1
        )
        gain = scores.max(axis=1) - self._score(totals)
        split_indices = np.flatnonzero(gain > _MIN_GAIN)
        feature, threshold = np.divmod(scores[split_indices].argmax(axis=1), self.bins)
        np.add.at(state.gains, feature, gain[split_indices])

        # Store each node's value in its leftmost leaf, where its rows are routed unless it splits.
        leaves_per_child = trees.values.shape[1] // (2 * width)
        trees.values[tree_ids, 2 * positions * leaves_per_child] = self._value(totals)
        tree_ids = tree_ids[split_indices]
        positions = positions[split_indices]
        trees.feature[tree_ids, width + positions] = feature
        trees.threshold[tree_ids, width + positions] = threshold
        left = left[split_indices, feature, threshold]
        right = right[split_indices, feature, threshold]
        for side, sums in enumerate((left, right)):
            trees.values[tree_ids, (2 * positions + side) * leaves_per_child] = (
                self._value(sums)
            )
        sample_positions = trees.places(state.probe, level.depth + 1)
        sizes = np.array(
            [
                np.bincount(tree_positions, minlength=2 * width)
                for tree_positions in sample_positions
            ]
        )
        aggregate_mask = np.zeros(sizes.shape, bool)
        aggregate_mask[
            tree_ids,
            2 * positions + (sizes[:, 1::2] < sizes[:, ::2])[tree_ids, positions],
        ] = True
        return split_indices, aggregate_mask

    def _score(self, sums: np.ndarray) -> np.ndarray:
        """Return twice the loss reduction of the optimal leaf value for these sums."""
        return sums.real**2 / (sums.imag + self.l2)

    def _value(self, sums: np.ndarray) -> np.ndarray:
        return -self.learning_rate * sums.real / (sums.imag + self.l2)


def _accumulate_root_histograms(rows: _Gradients, histograms: np.ndarray) -> None:
    """Fill root histograms via joint bins of feature pairs, which is faster as roots hold all rows."""
    _, feature_count, bins = histograms.shape
    feature_pairs = [
        (first, (first + 1) % feature_count) for first in range(0, feature_count, 2)
    ]
    joint_bins = [
        rows.x[first] * np.intp(bins) + rows.x[second]
        for first, second in feature_pairs
    ]
    for histogram, grad_hess in zip(histograms, rows.terms, strict=True):
        grad_hess = grad_hess.astype(complex)
        for (first, second), indices in zip(feature_pairs, joint_bins):
            joint = np.zeros((bins, bins), complex)
            np.add.at(joint.ravel(), indices, grad_hess)
            histogram[first], histogram[second] = joint.sum(axis=1), joint.sum(axis=0)


def _accumulate_node_histograms(
    level: _Level, rows: _Gradients, histograms: np.ndarray
) -> None:
    sums = histograms.ravel()
    bins = histograms.shape[-1]
    node_offsets = (level.counted.cumsum() - 1).reshape(
        level.counted.shape
    ) * histograms[0].size
    for k, positions in enumerate(level.growing.places(rows.x, level.depth)):
        row_indices = np.flatnonzero(gather(level.counted[k], positions))
        offsets = gather(node_offsets[k], gather(positions, row_indices))
        grad_hess = gather(rows.terms[k], row_indices).astype(complex)
        for feature, feature_bins in enumerate(gather(rows.x, row_indices, axis=1)):
            np.add.at(sums[feature * bins :], offsets + feature_bins, grad_hess)


def _derive_sibling_histograms(
    level: _Level, counted: np.ndarray, parents: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted active nodes and their histograms, computing siblings as parent minus child."""
    nodes = np.flatnonzero(level.counted)
    if level.depth == 0:
        return nodes, counted
    nodes = np.concatenate([nodes, nodes ^ 1])
    order = nodes.argsort()
    return nodes[order], np.concatenate([counted, parents - counted])[order]


def _sample_block(block: Block) -> np.ndarray:
    return block.x[:, :: math.ceil(len(block.labels) / _SAMPLE_ROWS)].copy()


def _update_margins(trees: Trees, block: Block) -> Block:
    return block._replace(
        margins=block.margins + trees.margins(block.x, len(block.margins))
    )


def _losses(_: None, block: Block) -> np.ndarray:
    return loss_sums(block, _softmax(block.margins))


def _softmax(margins: np.ndarray) -> np.ndarray:
    weights = margins - margins.max(axis=0)
    np.exp(weights, out=weights)
    return np.divide(weights, weights.sum(axis=0), out=weights)
