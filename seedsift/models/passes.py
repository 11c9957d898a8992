"""Cache training sets as blocks of rows for iterative learners.

Rows are converted to matrices once rather than on every pass. In each pass, every partition computes
a fixed-size partial aggregate, such as gradients or histograms, and a tree aggregation sums them.
"""

import math
import pickle
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from time import perf_counter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import functions as F

from seedsift.functions.numbers import EPSILON
from seedsift.models.base import EpochLoss, TrainingSet
from seedsift.operators.points import assemble_points, group_indices_by_value, to_matrix
from seedsift.runtime import settle_worker, get_shared_dir, union_all

BLOCK_ROWS = 64_000
MAX_PARTITION_ROWS = 2_000_000
# Scanning this many rows takes about as long as merging one more partition's partial aggregate.
_ROWS_PER_MERGE = 3_000
FAN_IN = 16


class Block(NamedTuple):
    """A batch from one dataset, train rows first. ``x`` and ``margins`` have a column per row."""

    train_count: int
    labels: np.ndarray
    hashes: np.ndarray
    x: np.ndarray
    margins: np.ndarray | None = None


class TrainingBlockCache:
    """Context manager that caches one or more training sets and unpersists them on exit.

    ``blocks`` is an RDD of (dataset index, ``Block``) pairs. Lost partitions are recomputed from a
    checkpoint. ``seconds`` tracks the cumulative task time spent aggregating each dataset.
    """

    def __init__(self, datasets: Sequence[TrainingSet]):
        get_shared_dir(datasets[0].rows.sparkSession)
        self._partitions = partition_count = _partition_count(datasets)
        points_df = union_all(
            assemble_points(df, data.features).selectExpr(
                *(f"{dataset_id} AS number", f"{is_train} AS is_train"),
                *("class_index", "xxhash64(row_id) AS row_hash", "point"),
            )
            for dataset_id, data in enumerate(datasets)
            for is_train, df in ((True, data.rows), (False, data.validation))
            if df is not None
        )
        # Give each dataset a contiguous range, so partitions are balanced and hold few datasets each.
        partition_id = F.expr(
            f"int((number * {partition_count} + pmod(row_hash, {partition_count})) DIV {len(datasets)})"
        )
        blocks_df = points_df.repartitionById(partition_count, partition_id).mapInArrow(
            _pack_blocks, "block binary"
        )
        self._cached: list[RDD] = []
        self._derived: RDD | None = None
        self._keep(
            blocks_df.rdd.map(lambda row: pickle.loads(row.block)), checkpoint=True
        )
        self.seconds = Counter()

    def sum[S](
        self, states: Mapping[int, S], compute_sums: Callable[[S, Block], np.ndarray]
    ) -> dict[int, np.ndarray]:
        """Sum the per-block matrices from ``compute_sums`` for each dataset in ``states``."""

        def add_block(
            totals: dict[int, _PartialAggregate], keyed_block: tuple[int, Block]
        ) -> dict[int, _PartialAggregate]:
            settle_worker()
            (dataset_id, block), start_time = keyed_block, perf_counter()
            if dataset_id not in states:
                return totals
            sums = compute_sums(states[dataset_id], block)
            return _merge_aggregates(
                totals,
                {dataset_id: _PartialAggregate(sums, perf_counter() - start_time)},
            )

        depth = max(1, math.ceil(math.log(self._partitions, FAN_IN)))
        totals = (self._derived or self.blocks).treeAggregate(
            {}, add_block, _merge_aggregates, depth
        )
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        self.seconds.update(
            {dataset_id: total.seconds for dataset_id, total in totals.items()}
        )
        return {dataset_id: totals[dataset_id].sums for dataset_id in sorted(totals)}

    def rewrite[S](
        self,
        states: Mapping[int, S],
        transform: Callable[[S, Block], Block],
        checkpoint: bool = True,
    ) -> None:
        """Replace each block with the result of ``transform``, evaluated lazily in the next pass."""
        if not self.seconds:
            # No pass has read these blocks and none will, so there is no need to cache them.
            self._cached.pop().unpersist()
        self._keep(self._mapped(states, transform), checkpoint)

    def derive[S](
        self, states: Mapping[int, S], extract: Callable[[S, Block], tuple]
    ) -> None:
        """Cache each block's ``extract`` result as the input to ``sum`` until the next rewrite."""
        self._drop_derived()
        self._derived = self._mapped(states, extract).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )

    def _mapped[S](
        self, states: Mapping[int, S], transform: Callable[[S, Block], tuple]
    ) -> RDD:
        def transform_block(keyed_block: tuple[int, Block]) -> tuple[int, tuple]:
            settle_worker()
            dataset_id, block = keyed_block
            return dataset_id, transform(states[dataset_id], block)

        return self.blocks.map(transform_block)

    def _drop_derived(self) -> None:
        if self._derived:
            self._derived.unpersist()
        self._derived = None

    def _keep(self, blocks: RDD, checkpoint: bool) -> None:
        self._drop_derived()
        self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._cached.append(blocks)
        if checkpoint:
            blocks.checkpoint()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._drop_derived()
        for blocks in self._cached:
            blocks.unpersist()


def _partition_count(datasets: Sequence[TrainingSet]) -> int:
    """Choose few partitions for small inputs, or a multiple of the core count to avoid idle cores."""
    cores = datasets[0].rows.sparkSession.sparkContext.defaultParallelism
    row_count = sum(data.row_count for data in datasets)
    min_partitions = math.ceil(row_count / MAX_PARTITION_ROWS)
    if min_partitions > cores:
        return math.ceil(min_partitions / cores) * cores
    return max(
        min_partitions,
        min(math.ceil(math.sqrt(len(datasets) * row_count / _ROWS_PER_MERGE)), cores),
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group a partition's rows by dataset into pickled blocks of about ``BLOCK_ROWS`` rows."""
    buffers = defaultdict(list)

    def flush_buffer(dataset_id: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffers.pop(dataset_id))
        table = table.sort_by([("is_train", "descending"), ("row_hash", "ascending")])
        block = Block(
            int(table["is_train"].to_numpy().sum()),
            table["class_index"].to_numpy(),
            table["row_hash"].to_numpy().view(np.uint64),
            to_matrix(table["point"]).T.copy(),
        )
        return pa.record_batch({"block": [pickle.dumps((dataset_id, block))]})

    for batch in batches:
        for dataset_id, indices in group_indices_by_value(batch["number"].to_numpy()):
            buffers[dataset_id].append(batch.take(indices))
            if sum(map(len, buffers[dataset_id])) >= BLOCK_ROWS:
                yield flush_buffer(dataset_id)
    yield from map(flush_buffer, list(buffers))


@dataclass
class _PartialAggregate:
    """Partial sums over blocks and their compute time. All-zero columns are not serialised."""

    sums: np.ndarray
    seconds: float

    def __getstate__(self) -> tuple:
        nonzero_mask = self.sums.any(axis=0)
        return nonzero_mask, self.sums.compress(nonzero_mask, axis=1), self.seconds

    def __setstate__(self, state: tuple) -> None:
        nonzero_mask, sums, self.seconds = state
        self.sums = np.zeros((len(sums), len(nonzero_mask)), sums.dtype)
        for row, values in zip(self.sums, sums):
            row[nonzero_mask] = values


def _merge_aggregates(
    totals: dict[int, _PartialAggregate], others: dict[int, _PartialAggregate]
) -> dict[int, _PartialAggregate]:
    for dataset_id in totals.keys() & others.keys():
        totals[dataset_id].sums += others[dataset_id].sums
        totals[dataset_id].seconds += others[dataset_id].seconds
    return others | totals


def loss_sums(block: Block, probs: np.ndarray) -> np.ndarray:
    """Return a 2x2 array of log loss sums, then row counts, each as (train, validation)."""
    true_class_probs = probs[block.labels, np.arange(len(block.labels))]
    split_losses = np.split(
        -np.log(np.maximum(true_class_probs, EPSILON)), [block.train_count]
    )
    return np.array(
        [
            [losses.sum() for losses in split_losses],
            [len(losses) for losses in split_losses],
        ]
    )


def epoch_loss(epoch: int, sums: np.ndarray) -> EpochLoss:
    """Convert aggregated ``loss_sums`` to mean train and validation losses."""
    return EpochLoss(
        epoch, *(loss / count if count else None for loss, count in sums.T.tolist())
    )
