"""Random forests that are too large for the driver, as in Panda et al., PLANET (VLDB 2009).

Large nodes are split using class counts that Spark aggregates over all rows. The rows of each
smaller node are shuffled into one group, where its branch (subtree) is built locally. Branches are
stored in a distributed table and joined with the input rows for scoring.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsift.functions.draws import uniform
from seedsift.functions.sql import double
from seedsift.models.base import Model, TrainingSet, votes_to_predictions
from seedsift.models.passes import Block, TrainingBlockCache
from seedsift.operators.cells import ask_cells
from seedsift.operators.parcels import pack, unpack
from seedsift.operators.points import (
    assemble_points,
    from_matrix,
    gather,
    to_bins,
    to_matrix,
    schema_with_field,
)
from seedsift.runtime import materialize, resolve_output_dir, settle_worker
from seedsift.sources.tables import write_table

# Nodes with at most this many bootstrap rows are grown locally in a single group.
BRANCH_ROWS = 100_000
# Trees are fitted in batches that shuffle about this many rows per core.
_BATCH_ROWS = 4_000_000
# Sample size for candidate thresholds, matching Spark ML.
_THRESHOLD_SAMPLE_ROWS = 10_000
# Approximate number of nodes and of Arrow record batches per scoring group.
_NODES_PER_TREE_BATCH = 4_000_000
_SLICE_BLOCKS = 32
_SPLITS_PER_BATCH = 256
_STEPS_PER_BATCH = 4
_MIN_GAIN = 1e-9
# Quantization step. Sums of its multiples are exact in any order.
_RESOLUTION = 2.0**-24
_BRANCH_SCHEMA = """
    tree int, path array<array<int>>, node_count int, gains array<double>, nodes binary"""
# Maps 16 random bits to a row's bootstrap weight: Poisson with mean 1, as in Spark ML.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(n) for n in range(12)]),
    np.arange(2**16) + 0.5,
).astype(np.uint8)


class _NodePath(NamedTuple):
    """Identifies a node by its tree and the (feature, threshold, side) of each ancestor split."""

    tree: int
    path: tuple[tuple[int, int, int], ...] = ()


class _NodeSegments(NamedTuple):
    """Row indices of a branch's active nodes, with one contiguous segment per entry in ``nodes``."""

    rows: np.ndarray
    nodes: np.ndarray
    lengths: np.ndarray

    def parts(self) -> Iterator[Self]:
        offsets = np.append(0, self.lengths.cumsum())
        for start in range(0, len(self.nodes), _SPLITS_PER_BATCH):
            stop = min(start + _SPLITS_PER_BATCH, len(self.nodes))
            rows = self.rows[offsets[start] : offsets[stop]]
            yield _NodeSegments(rows, self.nodes[start:stop], self.lengths[start:stop])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-node values to per-row values."""
        return values[self.nodes].repeat(self.lengths)

    def bins(self, table: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return each row's bin for the feature selected at its node."""
        flat_indices = self.spread(features * table.shape[1])
        flat_indices += self.rows
        return gather(table, flat_indices)

    def children(
        self, goes_right: np.ndarray, child_ids: np.ndarray, classes: np.ndarray
    ) -> Self:
        """Return the segments of impure child nodes, ordered by ascending number of classes.

        ``child_ids`` and ``classes`` have a row per node and a column per side.
        """
        sort_keys = np.uint8(np.where(classes > 1, 2 * classes - [3, 2], 0))
        child_keys = sort_keys[self.nodes].ravel()
        order = child_keys.argsort(kind="stable")[np.count_nonzero(child_keys == 0) :]
        right_counts = np.add.reduceat(
            goes_right, self.lengths.cumsum() - self.lengths, dtype=np.int32
        )
        lengths = np.column_stack([self.lengths - right_counts, right_counts]).ravel()[
            order
        ]
        row_keys = (
            self.spread(sort_keys[:, 0]) * ~goes_right
            + self.spread(sort_keys[:, 1]) * goes_right
        )
        active_indices = row_keys.argsort(kind="stable")[
            len(goes_right) - lengths.sum() :
        ]
        return _NodeSegments(
            gather(self.rows, active_indices),
            child_ids[self.nodes].ravel()[order],
            lengths,
        )


@dataclass(frozen=True)
class BranchForestModel(Model):
    """A distributed forest. ``branches`` has a row per branch and is never collected to the driver."""

    edges: np.ndarray
    branches: DataFrame
    node_count: int
    class_count: int

    def predict(self, rows: DataFrame, key: str = "row_id") -> DataFrame:
        edges = self.edges
        class_count = self.class_count
        points_df = assemble_points(rows, self.features)

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                bins = to_bins(to_matrix(batch["point"]).T, edges).tobytes()
                passthrough = pack(batch.drop_columns("point"))
                yield pa.record_batch({"bins": [bins], "carried": [passthrough]})

        def score_blocks(blocks: pa.Table, branches: pa.Table) -> pa.Table:
            bins = [
                _decode_matrix(blob, np.int8, len(edges))
                for blob in blocks["bins"].to_pylist()
            ]
            end_offsets = np.cumsum([block_bins.shape[1] for block_bins in bins])
            votes = np.split(
                _sum_tree_votes(np.hstack(bins), branches, class_count),
                end_offsets[:-1],
            )
            return pa.table(
                {
                    "block": blocks["block"],
                    "votes": [block_votes.tobytes() for block_votes in votes],
                }
            )

        def merge_votes(block: pa.Table, partial_votes: pa.Table) -> pa.Table:
            votes = sum(
                np.frombuffer(blob) for blob in partial_votes["votes"].to_pylist()
            )
            passthrough = unpack(block["carried"][0].as_py())
            columns = [
                *passthrough.columns,
                from_matrix(votes.reshape(-1, class_count)),
            ]
            return pa.table(columns, [*passthrough.column_names, "votes"])

        blocks_df = points_df.mapInArrow(to_blocks, "bins binary, carried binary")
        blocks_df = materialize(
            blocks_df.withColumn("block", F.monotonically_increasing_id())
        )
        cores = rows.sparkSession.sparkContext.defaultParallelism
        tree_batch_count = max(
            cores, math.ceil(self.node_count / _NODES_PER_TREE_BATCH)
        )
        partial_votes_df = ask_cells(
            blocks_df.selectExpr(
                "block", "bins", f"explode(sequence(0, {tree_batch_count - 1})) AS cell"
            ),
            "block",
            self.branches.selectExpr(
                "tree", "path", "nodes", f"tree % {tree_batch_count} AS cell"
            ),
            score_blocks,
            "block bigint, votes binary",
            _SLICE_BLOCKS,
        )
        cogrouped = (
            blocks_df.drop("bins")
            .groupBy("block")
            .cogroup(partial_votes_df.groupBy("block"))
        )
        schema = schema_with_field(points_df.drop("point"), "votes", "array<double>")
        return votes_to_predictions(
            cogrouped.applyInArrow(merge_votes, schema), class_count
        )

    def save(self, folder: str) -> dict:
        write_table(self.branches, folder, "branches")
        sizes = {"node_count": self.node_count, "class_count": self.class_count}
        return {"edges": self.edges.tolist(), **sizes}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: tuple[str, ...], saved: dict
    ) -> Self:
        edges = np.array(saved["edges"])
        branches_df = spark.read.parquet(f"{folder}/branches")
        return cls(
            features, edges, branches_df, saved["node_count"], saved["class_count"]
        )


@dataclass(frozen=True)
class BranchGrower:
    """Forest trainer following Spark ML: Poisson bootstrap, Gini gain, sqrt(features) per split."""

    feature_count: int
    class_count: int
    depth: int
    bins: int
    seed: int

    def __post_init__(self) -> None:
        if max(self.bins, self.class_count) > 128:
            raise ValueError("A large forest can have at most 128 bins and 128 classes")

    def fit(self, data: TrainingSet, trees: int) -> BranchForestModel:
        spark = data.rows.sparkSession
        edges = self._bin_edges(data)
        folder = resolve_output_dir(spark, None, "forest")
        cores = spark.sparkContext.defaultParallelism
        batch_count = min(
            trees, math.ceil(trees * data.row_count / (cores * _BATCH_ROWS))
        )
        with TrainingBlockCache([replace(data, validation=None)]) as cache:
            cache.rewrite(
                {0: edges},
                lambda set_edges, block: block._replace(x=to_bins(block.x, set_edges)),
            )
            for batch in range(batch_count):
                roots = [_NodePath(tree) for tree in range(batch, trees, batch_count)]
                branch_roots, top_records = self._split_large_nodes(cache, roots)
                chunks_rdd = cache.blocks.values().flatMap(
                    partial(self._deal, branch_roots)
                )
                branches_rdd = chunks_rdd.groupByKey(3 * cores).map(
                    partial(self._grow, branch_roots)
                )
                records_rdd = branches_rdd.union(
                    spark.sparkContext.parallelize(top_records, 1)
                )
                spark.createDataFrame(records_rdd, _BRANCH_SCHEMA).write.parquet(
                    f"{folder}/{batch}"
                )
                branches_rdd.cleanShuffleDependencies()
        branches_df = spark.read.parquet(
            *(f"{folder}/{batch}" for batch in range(batch_count))
        )
        gain_exprs = (f"sum(gains[{feature}])" for feature in range(self.feature_count))
        node_count, *gains = branches_df.selectExpr(
            "sum(node_count)", *gain_exprs
        ).first()
        return BranchForestModel(
            data.features,
            edges,
            branches_df,
            node_count,
            self.class_count,
            gains=np.array(gains),
        )

    def _bin_edges(self, data: TrainingSet) -> np.ndarray:
        fraction = double(_THRESHOLD_SAMPLE_ROWS / data.row_count)
        sample_df = data.rows.filter(
            f"{uniform('row_id', self.seed, 'thresholds')} < {fraction}"
        )
        x = to_matrix(
            assemble_points(sample_df, data.features).select("point").toArrow()["point"]
        )
        return np.quantile(
            x, np.arange(1, self.bins) / self.bins, axis=0, method="lower"
        ).T

    def _split_large_nodes(
        self, cache: TrainingBlockCache, nodes: list[_NodePath]
    ) -> tuple[list, list]:
        """Split large nodes, one pass per level. Return branch roots and records for the other nodes."""
        branch_roots, top_records = [], []
        while nodes:
            candidate_features = np.vstack(
                [self._tried(self._random(node), 1) for node in nodes]
            )
            sums = cache.sum({0: (nodes, candidate_features)}, self._measure)[0]
            counts = np.moveaxis(
                sums.reshape(len(nodes), self.bins, self.class_count, -1), 0, 2
            )
            splits = zip(nodes, *_best_splits(counts.copy()), strict=True)
            next_level = []
            for node_index, (node, candidate, threshold, gain) in enumerate(splits):
                histogram = counts[:, :, node_index, candidate]
                if gain <= _MIN_GAIN * histogram.sum() or len(node.path) == self.depth:
                    top_records.append(
                        self._branch(node, [-1], [0], [0], histogram.sum(axis=0)[None])
                    )
                    continue
                feature = int(candidate_features[node_index, candidate])
                # Record the gain of a split above the branches as a row with no nodes.
                gains = np.bincount([feature], [gain], self.feature_count).tolist()
                top_records.append((*node, 0, gains, None))
                for side, child_counts in enumerate(
                    np.split(histogram, [threshold + 1])
                ):
                    child = _NodePath(
                        node.tree, (*node.path, (feature, int(threshold), side))
                    )
                    (
                        next_level if child_counts.sum() > BRANCH_ROWS else branch_roots
                    ).append(child)
            nodes = next_level
        return sorted(branch_roots), top_records

    def _measure(
        self, level: tuple[list[_NodePath], np.ndarray], block: Block
    ) -> np.ndarray:
        """Count bootstrap rows per node, bin, class and candidate feature."""
        nodes, candidate_features = level
        counts = np.zeros(
            (len(nodes), self.bins * self.class_count, candidate_features.shape[1])
        )
        for node_index, rows, weights in self._resampled(nodes, block):
            labels = gather(block.labels, rows).astype(np.intp)
            weights = weights.astype(float)
            for candidate, feature in enumerate(candidate_features[node_index]):
                flat_indices = (
                    gather(block.x[feature], rows) * np.intp(self.class_count) + labels
                )
                counts[node_index, :, candidate] = np.bincount(
                    flat_indices, weights, counts.shape[1]
                )
        return counts.reshape(1, -1)

    def _deal(
        self, nodes: list[_NodePath], block: Block
    ) -> Iterator[tuple[int, tuple]]:
        """Yield the block's compressed bins, labels and bootstrap weights, keyed by node index."""
        table = np.vstack([block.x, *[block.labels.astype(np.int8)] * 2])
        for node_index, rows, weights in self._resampled(nodes, block):
            chunk = gather(table, rows, axis=1)
            chunk[-1] = weights
            yield node_index, (
                pa.compress(chunk.tobytes(), "zstd", asbytes=True),
                chunk.size,
            )

    def _resampled(self, nodes: list[_NodePath], block: Block) -> Iterator[tuple]:
        """Yield (node index, row indices, bootstrap weights) for each non-empty node."""
        for tree, paths in _group_by_tree(nodes):
            salt = (
                np.random.default_rng([self.seed, tree]).integers(
                    2**64, dtype=np.uint64
                )
                | 1
            )
            weights = gather(
                _POISSON_LOOKUP, (block.hashes * salt >> 48).view(np.int64)
            )
            for node_index, rows in _route_rows(
                paths, block.x, np.flatnonzero(weights > 0)
            ):
                yield node_index, rows, gather(weights, rows)

    def _grow(
        self, branch_roots: list[_NodePath], group: tuple[int, Sequence[tuple]]
    ) -> tuple:
        """Build the branch rooted at one node, level by level."""
        settle_worker()
        root = branch_roots[group[0]]
        chunks = (pa.decompress(*chunk, "zstd") for chunk in group[1])
        table = np.hstack(
            [_decode_matrix(chunk, np.int8, self.feature_count + 2) for chunk in chunks]
        )
        rng = self._random(root)
        row_count = table.shape[1]
        levels = []
        totals = np.bincount(table[-2], table[-1], self.class_count)[None]
        if len(root.path) == self.depth:
            return self._branch(root, [-1], [0], [0], totals)
        segments = _NodeSegments(
            np.arange(row_count), np.array([0]), np.array([row_count])
        )
        while len(totals):
            feature, threshold, gain, left_counts = self._splits(
                table, segments, totals, rng
            )
            goes_right = segments.bins(table, feature) > segments.spread(threshold)
            is_split = gain > _MIN_GAIN * totals.sum(axis=1)
            feature[~is_split] = -1
            levels.append(
                (feature, threshold * is_split, gain * is_split, totals[~is_split])
            )
            child_counts = np.stack([left_counts, totals - left_counts], axis=1)
            can_grow = is_split & (len(root.path) + len(levels) < self.depth)
            classes = np.count_nonzero(child_counts, axis=2) * can_grow[:, None]
            segments = segments.children(
                goes_right, 2 * is_split.cumsum()[:, None] - [2, 1], classes
            )
            totals = child_counts[is_split].reshape(-1, self.class_count)
        return self._branch(root, *map(np.concatenate, zip(*levels, strict=True)))

    def _splits(
        self,
        table: np.ndarray,
        runs: _NodeSegments,
        totals: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, ...]:
        """Return each active node's best feature, threshold, gain and left-child class counts."""
        width, has_class = len(totals), totals > 0
        feature = np.full(width, -1)
        threshold = np.zeros(width, np.int8)
        gain = np.zeros(width)
        sampled_features = self._tried(rng, len(runs.nodes))
        slots = has_class.cumsum(axis=1) - 1
        candidate_features = np.zeros((width, sampled_features.shape[1]), np.intp)
        left_counts = np.zeros(totals.shape)
        candidate_features[np.sort(runs.nodes)] = sampled_features
        for batch in runs.parts():
            nodes = batch.nodes
            counts = self._counts(table, batch, slots[batch.nodes], candidate_features)
            candidate, threshold[nodes], gain[nodes] = _best_splits(counts)
            feature[nodes] = candidate_features[nodes, candidate]
            left_counts[nodes] = counts[
                threshold[nodes], slots[nodes].T, np.arange(len(nodes)), candidate
            ].T
        return feature, threshold, gain, left_counts * has_class

    def _counts(
        self,
        table: np.ndarray,
        runs: _NodeSegments,
        slots: np.ndarray,
        candidate_features: np.ndarray,
    ) -> np.ndarray:
        """Count the segments' bootstrap rows per bin, class, node and candidate feature.

        Most nodes have only two or three classes, so ``slots`` maps them to compact per-node indices.
        """
        counts = np.zeros(
            (self.bins, slots.max() + 1, len(slots), candidate_features.shape[1])
        )
        node_indices = np.arange(len(slots))
        offsets = (
            slots * len(slots) + node_indices[:, None]
        ) * candidate_features.shape[1]
        node_offsets = (node_indices * self.class_count).repeat(runs.lengths)
        offsets = gather(offsets, node_offsets + gather(table[-2], runs.rows))
        weights = gather(table[-1], runs.rows).astype(float)
        for candidate, features in enumerate(candidate_features.T):
            flat_indices = runs.bins(table, features) * np.intp(counts[0].size)
            flat_indices += offsets
            np.add.at(counts.ravel()[candidate:], flat_indices, weights)
        return counts

    def _branch(
        self, place: _NodePath, feature, threshold, gain, leaf_counts: np.ndarray
    ) -> tuple:
        """Serialize a branch as a model table row. Nodes are in level order; leaves have feature -1."""
        probabilities = leaf_counts / np.maximum(
            leaf_counts.sum(axis=1, keepdims=True), 1
        )
        columns = {
            "feature": np.array(feature, np.int16),
            "threshold": np.array(threshold, np.int8),
            "shares": np.float32(np.rint(probabilities / _RESOLUTION) * _RESOLUTION),
        }
        nodes = {
            name: from_matrix(column.reshape(1, -1)) for name, column in columns.items()
        }
        gains = np.bincount(np.maximum(feature, 0), gain, self.feature_count)
        return *place, len(feature), gains.tolist(), pack(pa.record_batch(nodes))

    def _random(self, place: _NodePath) -> np.random.Generator:
        sides = [side + 1 for _, _, side in place.path]
        return np.random.default_rng([self.seed, place.tree, 1, *sides])

    def _tried(self, rng: np.random.Generator, node_count: int) -> np.ndarray:
        order = rng.random((node_count, self.feature_count)).argsort(axis=1)
        return order[:, : math.ceil(math.sqrt(self.feature_count))]


def _best_splits(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best candidate feature index, threshold and impurity decrease.

    ``counts`` is indexed by (bin, class, node, candidate feature) and is made cumulative in place.
    """
    for previous, current in zip(counts, counts[1:]):
        current += previous
    sizes = counts.sum(axis=1)
    left = np.einsum("bknt,bknt->bnt", counts, counts)
    right = left[-1] - 2 * np.einsum("bknt,knt->bnt", counts, counts[-1]) + left
    purity = left / np.maximum(sizes, 1) + right / np.maximum(sizes[-1] - sizes, 1)
    gains = np.moveaxis(purity - purity[-1], 0, -1).reshape(counts.shape[2], -1)
    return *np.divmod(gains.argmax(axis=1), len(counts)), gains.max(axis=1)


def _group_by_tree(nodes: Sequence[_NodePath]) -> Iterator[tuple[int, list[tuple]]]:
    """Yield each tree with its (node index, path) pairs. ``nodes`` must be sorted by tree."""
    for tree, tree_nodes in groupby(enumerate(nodes), lambda item: item[1].tree):
        yield tree, [(node_index, node.path) for node_index, node in tree_nodes]


def _route_rows(
    paths: list[tuple], bins: np.ndarray, rows: np.ndarray
) -> Iterator[tuple]:
    """Route ``rows`` along ``paths``, yielding (node index, row indices) for each node reached."""
    paths_by_split = defaultdict(lambda: ([], []))
    for node_index, path in paths if len(rows) else ():
        if path:
            feature, threshold, side = path[0]
            paths_by_split[feature, threshold][side].append((node_index, path[1:]))
        else:
            yield node_index, rows
    for (feature, threshold), (left_paths, right_paths) in paths_by_split.items():
        goes_right = gather(bins[feature], rows) > threshold
        yield from _route_rows(left_paths, bins, rows.compress(~goes_right))
        yield from _route_rows(right_paths, bins, rows.compress(goes_right))


def _sum_tree_votes(
    bins: np.ndarray, branches: pa.Table, class_count: int
) -> np.ndarray:
    """Sum each row's leaf class probabilities over the trees in ``branches``."""
    votes = np.zeros((bins.shape[1], class_count))
    branches = branches.drop_null().sort_by("tree")
    branch_roots = list(
        map(_NodePath, branches["tree"].to_pylist(), branches["path"].to_pylist())
    )
    for _, paths in _group_by_tree(branch_roots):
        leaves = np.empty(len(votes), np.intp)
        probabilities = []
        leaf_count = 0
        for branch_index, rows in _route_rows(paths, bins, np.arange(len(votes))):
            nodes = unpack(branches["nodes"][branch_index].as_py())
            feature, threshold, branch_probabilities = (
                column.values.to_numpy() for column in nodes.columns
            )
            leaves[rows] = leaf_count + _find_leaves(feature, threshold, bins, rows)
            probabilities.append(branch_probabilities.reshape(-1, class_count))
            leaf_count += len(probabilities[-1])
        votes += gather(np.concatenate(probabilities), leaves, axis=0)
    return votes


def _find_leaves(
    feature: np.ndarray, threshold: np.ndarray, bins: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each row's leaf index in a branch. Leaves self-loop, so extra steps are no-ops."""
    is_split = feature >= 0
    left_child = np.where(is_split, 2 * is_split.cumsum() - 1, np.arange(len(feature)))
    offsets = feature.clip(0) * np.intp(bins.shape[1])
    threshold = np.where(is_split, threshold, np.int8(127))
    row_nodes = np.zeros(len(rows), np.intp)
    active_indices = np.arange(len(rows))
    while len(active_indices):
        nodes = gather(row_nodes, active_indices)
        active_rows = gather(rows, active_indices)
        for _ in range(_STEPS_PER_BATCH):
            goes_right = gather(bins, gather(offsets, nodes) + active_rows) > gather(
                threshold, nodes
            )
            nodes = gather(left_child, nodes) + goes_right
        row_nodes[active_indices] = nodes
        active_indices = active_indices.compress(gather(is_split, nodes))
    return gather((~is_split).cumsum() - 1, row_nodes)


def _decode_matrix(blob: bytes, dtype: type, height: int) -> np.ndarray:
    return np.frombuffer(blob, dtype).reshape(height, -1)
