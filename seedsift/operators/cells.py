"""Range-partition rows in multiple dimensions, into cells small enough for a single task.

Cell boundaries are estimated from samples, as in Spark's range partitioner. Cell sizes are then
counted on the full dataset, and oversized cells are split again.
"""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedsift.errors import DataError
from seedsift.functions.draws import uniform
from seedsift.functions.sql import double, quoted
from seedsift.operators.points import to_matrix
from seedsift.runtime import (
    BROADCAST_SETTING,
    fits_broadcast,
    local_frame,
    settle_worker,
    shuffle_partitions,
)

# Estimated size per cell of the boundaries, or of any table with one row per cell.
_CELL_BYTES = 32
_SAMPLES_PER_CELL = 64
_MIN_SAMPLE, _MAX_SAMPLE = 4096, 131_072
_SLICE_ROWS = 100_000
_CELLS_PER_REGION = 64
_LISTED_CELLS = 64
# Tolerance for rounding error in rotated coordinates.
_MARGIN = 1e-11


class CellBoundaries(NamedTuple):
    """A k-d tree of splits along ``axes``. Node 0 is the root, and each leaf is a cell.

    A node's children are at indices ``lower`` and ``lower + 1``. Leaves have an ``axis`` of -1.
    """

    axes: np.ndarray
    axis: np.ndarray
    threshold: np.ndarray
    lower: np.ndarray

    @classmethod
    def of(cls, axes, axis=(-1,), threshold=(0.0,), lower=(0,)) -> Self:
        return cls(
            np.array(axes), np.int16(axis), np.array(threshold, float), np.int32(lower)
        )

    def cells_near(
        self, x: np.ndarray, radius: np.ndarray | None = None
    ) -> pa.ListArray:
        """Return the cell containing each point or, if given, all cells within its ``radius``."""
        x = x @ self.axes
        if radius is not None:
            radius = radius + _MARGIN * (radius + np.abs(x).max(axis=1) + 1)
        rows = np.arange(len(x))
        nodes = np.zeros(len(x), np.int32)
        sq_dists = np.zeros(x.shape)
        matches = []
        while len(rows):
            is_internal = self.axis[nodes] >= 0
            matches.append((rows[~is_internal], nodes[~is_internal]))
            rows = rows[is_internal]
            nodes = nodes[is_internal]
            axis, lower = self.axis[nodes], self.lower[nodes]
            signed_dist = x[rows, axis] - self.threshold[nodes]
            nodes = lower + (signed_dist > 0)
            if radius is not None:
                split_sq_dist = np.clip(signed_dist / radius[rows], -2, 2) ** 2
                sq_dists = sq_dists.compress(is_internal, axis=0)
                candidates = np.flatnonzero(split_sq_dist <= 1)
                far_sq_dists = sq_dists[candidates]
                far_sq_dists[np.arange(len(candidates)), axis[candidates]] = (
                    split_sq_dist[candidates]
                )
                in_radius = far_sq_dists.sum(axis=1) <= 1
                candidates = candidates[in_radius]
                sq_dists = np.vstack([sq_dists, far_sq_dists[in_radius]])
                rows = np.append(rows, rows[candidates])
                nodes = np.append(
                    nodes, lower[candidates] + (signed_dist[candidates] <= 0)
                )
        rows, cells = map(np.concatenate, zip(*matches, strict=True))
        order = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[order], np.arange(len(x) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), cells[order])

    def districts(self) -> np.ndarray:
        """Map each node to its district: the largest enclosing subtree within a cell count limit.

        Nodes over the limit map to -1. There are at least as many districts as cells per district,
        so small tables are still distributed.
        """
        internal_nodes = np.flatnonzero(self.axis >= 0)
        sizes = np.ones(len(self.axis), int)
        for node in internal_nodes[::-1]:
            sizes[node] = sizes[self.lower[node]] + sizes[self.lower[node] + 1]
        is_small = sizes <= min(_CELLS_PER_REGION, np.sqrt(sizes[0]))
        districts = np.where(is_small, np.arange(len(sizes)), -1)
        for node in internal_nodes[is_small[internal_nodes]]:
            districts[self.lower[node] : self.lower[node] + 2] = districts[node]
        return districts

    def uncut(self, node_mask: np.ndarray) -> Self:
        """Return a pruned copy in which the nodes selected by ``node_mask`` are leaves."""
        return self._replace(axis=np.where(node_mask, -1, self.axis))

    def refined(self, subtrees: Mapping[int, tuple]) -> Self:
        """Return a copy with the given cells replaced by subtrees, each indexed from 0."""
        axis, threshold, lower = (column.tolist() for column in self[1:])
        for cell, (subtree_axis, subtree_threshold, subtree_lower) in sorted(
            subtrees.items()
        ):
            shifted_lower = [node + len(axis) - 1 for node in subtree_lower]
            for column, values in (
                (axis, subtree_axis),
                (threshold, subtree_threshold),
                (lower, shifted_lower),
            ):
                column[cell] = values[0]
                column += values[1:]
        return self.of(self.axes, axis, threshold, lower)

    def to_json(self) -> dict[str, list]:
        return {name: column.tolist() for name, column in self._asdict().items()}


def assign_cells(
    points_df: DataFrame, borders: CellBoundaries, radius: Column | None = None
) -> DataFrame:
    """Add the ``cell`` of each ``point``. Given a ``radius``, emit one row per cell within it."""
    broadcast_boundaries = points_df.sparkSession.sparkContext.broadcast(borders)

    @F.arrow_udf("array<int>")
    def find_cells(*columns: pa.Array) -> pa.Array:
        settle_worker()
        return broadcast_boundaries.value.cells_near(
            to_matrix(columns[0]), *map(np.asarray, columns[1:])
        )

    cells = find_cells("point") if radius is None else find_cells("point", radius)
    return points_df.withColumn("cell", F.explode_outer(cells))


def compute_cell_boundaries(
    points_df: DataFrame, axes: np.ndarray, point_count: int, cell_rows: int
) -> CellBoundaries:
    """Compute boundaries for cells of about ``cell_rows`` rows, and at most twice that.

    ``points_df`` must have a unique ``id`` and few rows per ``point``, since identical points cannot
    be split. The boundaries and per-cell tables are broadcast, so this raises ``DataError`` if they
    would exceed the broadcast limit.
    """
    spark = points_df.sparkSession
    boundaries = CellBoundaries.of(axes)
    if not fits_broadcast(spark, _CELL_BYTES * (2 * point_count // cell_rows)):
        raise DataError(
            f"{point_count} rows make too many cells of {cell_rows}; "
            f"raise cell_rows or {BROADCAST_SETTING}"
        )

    def split_cell(sample: pa.Table) -> pa.Table:
        x = to_matrix(sample.sort_by("id")["point"]) @ axes
        splits = _compute_median_splits(
            x, max(1, cell_rows * sample["rate"][0].as_py())
        )
        columns = {
            name: [column]
            for name, column in zip(CellBoundaries._fields[1:], zip(*splits))
        }
        return pa.table({"cell": sample["cell"][:1], **columns})

    oversized = [(0, point_count)] if point_count > 2 * cell_rows else []
    while oversized:
        rates = [
            (cell, _sample_rate(row_count, cell_rows)) for cell, row_count in oversized
        ]
        random_expr = uniform("id", len(boundaries.axis), "borders")
        sampled_df = points_df.filter(
            f"{random_expr} < {double(max(rate for _, rate in rates))}"
        )
        subtrees = (
            assign_cells(sampled_df, boundaries)
            .join(
                F.broadcast(local_frame(spark, rates, "cell int, rate double")), "cell"
            )
            .filter(f"{random_expr} < rate")
            .groupBy("cell")
            .applyInArrow(
                split_cell,
                "cell int, axis array<long>, threshold array<double>, lower array<long>",
            )
            .collect()
        )
        refined = boundaries.refined({row.cell: row[1:] for row in subtrees})
        if len(refined.axis) == len(boundaries.axis):
            break
        boundaries = refined
        sizes_df = assign_cells(points_df, boundaries).groupBy("cell").count()
        oversized = sizes_df.filter(f"count > {2 * cell_rows}").collect()
    return boundaries


def _sample_rate(rows: int, cell_rows: int) -> float:
    sample_size = min(
        max(_SAMPLES_PER_CELL * rows / cell_rows, _MIN_SAMPLE), _MAX_SAMPLE
    )
    return min(1.0, sample_size / rows)


def _compute_median_splits(
    sample: np.ndarray, cell_rows: float
) -> list[tuple[int, float, int]]:
    """Repeatedly split a sample at the median of its widest axis until leaves fit ``cell_rows``."""
    splits, node_samples = [], [sample]
    for x in node_samples:
        median = np.quantile(x, 0.5, axis=0, method="lower")
        deviations = np.abs(x - median)
        axis = int(
            np.lexsort([deviations.max(axis=0), np.median(deviations, axis=0)])[-1]
        )
        if len(x) <= cell_rows or not deviations.any():
            splits.append((-1, 0.0, 0))
            continue
        median_is_max = median[axis] == x[:, axis].max()
        threshold = (
            np.nextafter(median[axis], -np.inf) if median_is_max else median[axis]
        )
        splits.append((axis, float(threshold), len(node_samples)))
        node_samples += [x[x[:, axis] <= threshold], x[x[:, axis] > threshold]]
    return splits


def ask_cells(
    queries_df: DataFrame,
    key: str,
    reference_df: DataFrame,
    query_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    slice_rows: int | None = None,
    query_counts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Cogroup materialised queries with the reference rows of each ``cell`` and apply ``query_fn``.

    To handle skew, queries are salted by ``key`` into slices of bounded size, and the cell's
    reference rows are replicated to each slice. Slices are few and cost far more than their size
    suggests, so they are assigned to tasks round-robin, starting with the most queried cell.
    If a row holds multiple queries, pass the number of queries per cell as ``query_counts``.
    """
    spark = queries_df.sparkSession
    slice_rows = slice_rows or _SLICE_ROWS
    if query_counts is None:
        query_counts = dict(queries_df.groupBy("cell").count().collect())
    spans, slice_count = [], 0
    for cell in sorted(query_counts, key=query_counts.get, reverse=True):
        spans.append((cell, slice_count, math.ceil(query_counts[cell] / slice_rows)))
        slice_count += spans[-1][-1]
    max_partitions = max(
        shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    partition_count = max(1, min(slice_count, max_partitions))

    def group_by_slice(df: DataFrame, slice_expr: str):
        salted_df = _with_slice_ranges(df, spans).selectExpr(
            *map(quoted, df.columns), f"{slice_expr} AS slice"
        )
        return salted_df.repartitionById(partition_count, "slice").groupBy("slice")

    def process_slice(queries: pa.Table, reference: pa.Table) -> pa.Table:
        settle_worker()
        if not len(queries):
            return pa.table({})
        return query_fn(queries.drop_columns("slice"), reference.drop_columns("slice"))

    return (
        group_by_slice(
            queries_df, f"slice + int(pmod(xxhash64({quoted(key)}), slices))"
        )
        .cogroup(
            group_by_slice(reference_df, "explode(sequence(slice, slice + slices - 1))")
        )
        .applyInArrow(process_slice, schema)
    )


def _with_slice_ranges(df: DataFrame, spans: list[tuple[int, int, int]]) -> DataFrame:
    """Filter to the cells in ``spans``, adding each one's first ``slice`` and number of ``slices``.

    Small lookups are inlined in the query plan to avoid the extra jobs of a broadcast join.
    """
    if not 0 < len(spans) <= _LISTED_CELLS:
        lookup = local_frame(df.sparkSession, spans, "cell int, slice int, slices int")
        return df.join(F.broadcast(lookup), "cell")
    lookup = ", ".join("{}, array(struct({}, {}))".format(*span) for span in spans)
    return df.selectExpr(
        "*", f"inline(try_element_at(map({lookup}), cell)) AS (slice, slices)"
    )
