"""Exact quantiles of many columns in a few large groups, without unpivoting.

Each target rank lies in a range of values. One pass samples pivots from the range, and the next
counts the values between them, which shrinks the range several thousand times. Once a range is small
enough, its values are shuffled into one group and sorted (Floyd and Rivest, CACM 1975).
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedsift.functions.sql import array, to_aliased_columns, quoted, with_sql_columns
from seedsift.operators.points import from_matrix, group_indices_by_value
from seedsift.operators.quantiles import MAX_SORT_VALUES
from seedsift.runtime import collect_at_most, local_frame, ship_package

MAX_SERIES = 2_000
_PIVOTS = 4096
_MAX_CONCURRENT_BATCHES = 8
_PARTIAL_SCHEMA = "number bigint, values array<double>"


class _Range(NamedTuple):
    """An open interval with ``inside`` values within it and ``below`` values preceding it."""

    group: int
    column: int
    inside: int
    below: int = 0
    low: float = -math.inf
    high: float = math.inf


def quantiles_of_few_groups(
    frame: DataFrame,
    columns: Sequence[str],
    positions: Mapping[str, str],
    keys: Sequence[str],
    sortable_values: int = MAX_SORT_VALUES,
) -> DataFrame:
    """Compute the same result as ``exact_quantiles`` for up to ``MAX_SERIES`` group-column pairs."""
    spark = frame.sparkSession
    key_cols = [quoted(key) for key in keys]
    count_exprs = {
        "row_count": "count(*)",
        "counts": array(f"count({quoted(x)})" for x in columns),
    }
    counts_df = (
        frame.groupBy(*key_cols)
        .agg(*to_aliased_columns(count_exprs))
        .selectExpr("*", "posexplode(counts) AS (place, value_count)")
        .selectExpr(
            *key_cols,
            "place",
            "value_count",
            "row_count - value_count AS missing_count",
        )
    )
    series = collect_at_most(
        with_sql_columns(counts_df, positions), MAX_SERIES, "pairs of group and column"
    )
    group_ids = {
        key: n
        for n, key in enumerate(dict.fromkeys(row[: len(keys)] for row in series))
    }
    target_ranks = {
        _Range(group_ids[row[: len(keys)]], row.place, row.value_count): sorted(
            {
                round_fn(row[name])
                for name in positions
                for round_fn in (math.floor, math.ceil)
            }
        )
        for row in series
        if row.value_count
    }
    key_schema = frame.select(*key_cols).schema.toDDL()
    group_ids_df = local_frame(
        spark, ((*key, n) for key, n in group_ids.items()), f"{key_schema}, n int"
    )
    joined_df = frame.join(
        F.broadcast(group_ids_df),
        [frame[k].eqNullSafe(group_ids_df[k]) for k in key_cols],
    )
    value_cols = (frame[quoted(name)].cast("double") for name in columns)
    rank_values = _select_by_rank(
        joined_df.select(*value_cols, group_ids_df.n), target_ranks, sortable_values
    )

    def interpolate_quantile(group: int, column: int, position: float) -> float:
        low, high = (
            rank_values[group, column, round_fn(position)]
            for round_fn in (math.floor, math.ceil)
        )
        return low if low == high else low * (1 - position % 1) + high * (position % 1)

    rows = (
        (*row[: len(keys)], columns[row.place], row.value_count, row.missing_count)
        + tuple(
            (
                interpolate_quantile(group_ids[row[: len(keys)]], row.place, row[name])
                if row.value_count
                else None
            )
            for name in positions
        )
        for row in series
    )
    fields = ("measure string", "value_count bigint", "missing_count bigint")
    schema = ", ".join([key_schema, *fields, *(f"{name} double" for name in positions)])
    return local_frame(spark, rows, schema)


def _select_by_rank(
    rows: DataFrame, target_ranks: Mapping[_Range, list[int]], sortable_values: int
) -> dict:
    """Map each (group, column, rank) to its value. The last column of ``rows`` is the group ID."""

    def downsample(interval: _Range, values: np.ndarray) -> np.ndarray:
        is_small = interval.inside <= sortable_values
        return values if is_small else values[:: math.ceil(interval.inside / _PIVOTS)]

    def select_values_or_pivots(interval: _Range, values: np.ndarray) -> np.ndarray:
        if interval.inside <= sortable_values:
            return np.sort(values)[np.array(target_ranks[interval]) - interval.below]
        return np.unique(values[:: max(1, len(values) // _PIVOTS)])

    rank_values, pivots = {}, {}
    for interval, values in _aggregate_ranges(
        rows, list(target_ranks), downsample, np.concatenate, select_values_or_pivots
    ):
        if interval.inside <= sortable_values:
            rank_values |= {
                (*interval[:2], rank): x
                for rank, x in zip(target_ranks[interval], values.tolist())
            }
        else:
            pivots[interval] = values

    def count_by_pivot(interval: _Range, values: np.ndarray) -> np.ndarray:
        """Count the values ``< pivot`` and ``<= pivot`` for each pivot."""
        values = np.sort(values)
        counts = [
            values.searchsorted(pivots[interval], side) for side in ("left", "right")
        ]
        return np.column_stack(counts).ravel().astype(float)

    pending_ranks = defaultdict(list)
    for interval, counts in _aggregate_ranges(
        rows, list(pivots), count_by_pivot, sum, lambda _, total: total
    ):
        offsets = [0, *counts.astype(int).tolist(), interval.inside]
        bounds = [interval.low, *pivots[interval].tolist(), interval.high]
        for rank in target_ranks[interval]:
            bucket = int(counts.searchsorted(rank - interval.below, "right"))
            low, high = bounds[bucket // 2 : bucket // 2 + 2]
            if bucket % 2:
                rank_values[*interval[:2], rank] = high
            else:
                sizes = (
                    offsets[bucket + 1] - offsets[bucket],
                    interval.below + offsets[bucket],
                )
                pending_ranks[_Range(*interval[:2], *sizes, low, high)].append(rank)
    return rank_values | (
        _select_by_rank(rows, pending_ranks, sortable_values) if pending_ranks else {}
    )


def _aggregate_ranges(
    rows: DataFrame,
    ranges: Sequence[_Range],
    compute_partial: Callable[[_Range, np.ndarray], np.ndarray],
    combine: Callable[[list[np.ndarray]], np.ndarray],
    finalize: Callable[[_Range, np.ndarray], np.ndarray],
) -> list[tuple[_Range, np.ndarray]]:
    """Aggregate each range's values in one pass: compute partials, combine them, then finalize."""
    if not ranges:
        return []
    ship_package(rows.sparkSession)

    def to_record_batch(range_id: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"number": [range_id], "values": from_matrix(values[None])}
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = defaultdict(list)
        for table in map(
            pa.Table.from_batches, batched(batches, _MAX_CONCURRENT_BATCHES)
        ):
            *columns, group_ids = (column.to_numpy() for column in table.columns)
            indices_by_group = dict(group_indices_by_value(group_ids))
            for range_id, interval in enumerate(ranges):
                if interval.group in indices_by_group:
                    values = columns[interval.column].take(
                        indices_by_group[interval.group]
                    )
                    partial = compute_partial(
                        interval,
                        values[(values > interval.low) & (values < interval.high)],
                    )
                    partials[range_id] = [combine([*partials[range_id], partial])]
        yield from (
            to_record_batch(range_id, values)
            for range_id, (values,) in partials.items()
        )

    def merge_partials(group: pa.Table) -> pa.Table:
        range_id = group["number"][0].as_py()
        combined = combine([partial.values.to_numpy() for partial in group["values"]])
        return pa.table(to_record_batch(range_id, finalize(ranges[range_id], combined)))

    merged_df = (
        rows.mapInArrow(aggregate_partition, _PARTIAL_SCHEMA)
        .groupBy("number")
        .applyInArrow(merge_partials, _PARTIAL_SCHEMA)
    )
    range_ids, values = merged_df.toArrow().columns
    return [
        (ranges[n], result.values.to_numpy())
        for n, result in zip(range_ids.to_pylist(), values)
    ]
