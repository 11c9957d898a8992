"""Exact quantiles for groups of any size, with a bounded number of values per task.

Spark's ``percentile`` holds all distinct values of a group in one task. For groups that are too
large for that, this module narrows the search range first: a mergeable sketch brackets each target
rank, the next pass sketches only the values inside the brackets, and so on. Every pass shrinks the
brackets at least 100-fold and shuffles only sketches. The final pass sorts the few remaining values
and only counts the rest, which gives the exact value at each rank.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedsift.functions.numbers import interpolate
from seedsift.functions.sql import (
    array,
    double,
    to_aliased_columns,
    quoted,
    text,
    string_array,
    with_sql_columns,
)
from seedsift.runtime import fits_broadcast, materialize, ship_package

MAX_SORT_VALUES = 100_000

# A quantile grid has a quarter step of error from sketching and one more step from merging. A
# bracket spans five or six steps plus that error on each side.
_GRID_STEPS = 1000
_SKETCH_ACCURACY = 4 * _GRID_STEPS
_SHRINK_FACTOR = 100
# Two-stage merge: combine a group's sketches into this many buckets, then merge the bucket grids.
_SKETCH_BUCKETS = 256
_GRID = "CAST(split({}, ' ') AS array<double>)".format(
    text(" ".join(str(step / _GRID_STEPS) for step in range(_GRID_STEPS + 1)))
)
_BRACKET_BYTES = 200
_MAX_SALTS = 10_000
_COUNT_EXPRS = {
    "value_count": "count(value)",
    "missing_count": "count(*) - count(value)",
}


def unpivot_measures(
    frame: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of the keys, ``measure`` (the column name) and ``value``."""
    key_cols = [quoted(key) for key in keys]
    exploded_df = frame.selectExpr(
        *key_cols, f"posexplode({array(map(quoted, columns))}) AS (place, value)"
    )
    return exploded_df.selectExpr(
        *key_cols, f"{string_array(columns)}[place] AS measure", "value"
    )


def column_quantiles(
    frame: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> list[list[float]]:
    """Approximate the quantiles of each column in a single pass, with at most 0.2% rank error."""
    grids_df = _sketch_quantiles(
        unpivot_measures(frame, columns), ["measure"], {"grid": "value"}, {}
    )
    grid_by_column = dict(grids_df.collect())
    return [
        [grid_by_column[name][round(fraction * _GRID_STEPS)] for fraction in fractions]
        for name in columns
    ]


def _sketch_quantiles(
    values_df: DataFrame,
    keys: Sequence[str],
    grid_exprs: Mapping[str, str],
    count_exprs: Mapping[str, str],
) -> DataFrame:
    """Compute evenly spaced quantiles of ``grid_exprs`` and totals of ``count_exprs`` per group."""
    ship_package(values_df.sparkSession)
    bucket_aggs = dict(count_exprs)
    for name, value_expr in grid_exprs.items():
        bucket_aggs[name] = (
            f"approx_percentile({value_expr}, {_GRID}, {_SKETCH_ACCURACY})"
        )
        bucket_aggs[f"{name}_weight"] = f"count({value_expr})"
    bucketed_df = values_df.selectExpr(
        "*", f"spark_partition_id() % {_SKETCH_BUCKETS} AS lane"
    )
    partials_df = bucketed_df.groupBy(*keys, "lane").agg(
        *to_aliased_columns(bucket_aggs)
    )

    def merge_buckets(group: pa.Table) -> pa.Table:
        return pa.table(
            {key: group[key][:1] for key in keys}
            | {name: [group[name].to_numpy().sum()] for name in count_exprs}
            | {
                name: _merge_quantile_grids(group[name], group[f"{name}_weight"])
                for name in grid_exprs
            }
        )

    schema = partials_df.select(*keys, *count_exprs, *grid_exprs).schema.toNullable()
    return partials_df.groupBy(*keys).applyInArrow(merge_buckets, schema)


def _merge_quantile_grids(grids: pa.ChunkedArray, weights: pa.ChunkedArray) -> pa.Array:
    """Merge a group's weighted bucket grids into one grid, or null if no bucket has a value.

    Equivalent to Spark's ``percentile``, but avoids rescanning all points for each quantile.
    """
    grids = grids.combine_chunks()
    points = grids.flatten().to_numpy()
    if not len(points):
        return pa.nulls(1, pa.list_(pa.float64()))
    order = points.argsort()
    cum_weights = weights.take(grids.value_parent_indices()).to_numpy()[order].cumsum()
    position = (cum_weights[-1] - 1) * (np.arange(_GRID_STEPS + 1) / _GRID_STEPS)
    low_rank = np.floor(position)
    high_rank = np.ceil(position)
    low, high = (
        points[order[cum_weights.searchsorted(rank + 1)]]
        for rank in (low_rank, high_rank)
    )
    interpolated = (high_rank - position) * low + (position - low_rank) * high
    return pa.array([np.where(low == high, low, interpolated)])


def at_quantile(fraction: float) -> str:
    """Return SQL for the zero-based position of a quantile in a group's sorted values."""
    return f"({double(fraction)} * (value_count - 1))"


def at_filled_quantile(fraction: float) -> str:
    """Return SQL for the position, among non-null values, of a quantile after median imputation.

    Imputation inserts a run of medians into the middle of the sorted values. Ranks before the run
    are unchanged, ranks inside it map to the median, and ranks after it shift back by its length.
    The median and the quantiles of the imputed column therefore need no separate passes.
    """
    imputed_position = f"({double(fraction)} * (value_count + missing_count - 1))"

    def to_original_rank(rank: str) -> str:
        return f"least({rank}, greatest({rank} - missing_count, (value_count - 1) / 2))"

    low = to_original_rank(f"floor({imputed_position})")
    high = to_original_rank(f"ceil({imputed_position})")
    return f"({low} + ({high} - {low}) * ({imputed_position} % 1))"


def exact_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    positions: Mapping[str, str],
    keys: Sequence[str] = (),
    aggregates: Mapping[str, str] | None = None,
    sortable_values: int = MAX_SORT_VALUES,
) -> DataFrame:
    """Compute linearly interpolated quantiles per group and column. Values must be finite or null.

    ``positions`` maps output names (plain identifiers) to ``at_quantile`` or ``at_filled_quantile``
    expressions. ``aggregates`` are extra aggregations of ``value`` computed in the final pass. The
    result also includes the keys, ``measure``, ``value_count`` and ``missing_count``.
    """
    brackets = _find_brackets(frame, columns, positions, keys, sortable_values)

    def with_brackets(df: DataFrame) -> DataFrame:
        """Add each group's brackets; small groups get unbounded ones."""
        bounds = _unbounded_brackets(positions)
        if brackets is None:
            return with_sql_columns(df, bounds)
        defaults = {
            name: f"coalesce({name}, {bound})" for name, bound in bounds.items()
        }
        return with_sql_columns(brackets.join_to(df, "left"), defaults)

    in_any_bracket = " OR ".join(map(_in_bracket_expr, positions))
    skipped_exprs = {
        f"{name}_skipped": f"value <= {name}_low AND NOT ({in_any_bracket})"
        for name in positions
    }
    flagged_df = with_brackets(unpivot_measures(frame, columns, keys)).select(
        *keys,
        "measure",
        "value",
        *to_aliased_columns({"is_kept": in_any_bracket, **skipped_exprs}),
    )
    aggregates = {**_COUNT_EXPRS, **(aggregates or {})}
    bracket_aggs = {name: f"count_if({name})" for name in skipped_exprs}
    bracket_aggs["kept"] = "sort_array(collect_list(IF(is_kept, value, NULL)))"
    aggregated_df = flagged_df.groupBy(*keys, "measure").agg(
        *to_aliased_columns(aggregates | bracket_aggs)
    )
    quantile_exprs = {name: _value_at_rank_expr(name) for name in positions}
    positions_df = _with_positions(with_brackets(aggregated_df), positions)
    return positions_df.select(
        *keys, "measure", *aggregates, *to_aliased_columns(quantile_exprs)
    )


class _Brackets(NamedTuple):
    """Lower and upper bounds on the value at each target position, per large group and column."""

    table: DataFrame
    keys: Sequence[str]
    size_bytes: int
    salts: int

    def join_to(self, df: DataFrame, how: str) -> DataFrame:
        """Join the brackets to ``df``: broadcast them if small, otherwise salt to handle skew."""
        join_keys = [
            name for name in (*self.keys, "measure") if name in self.table.columns
        ]
        if fits_broadcast(df.sparkSession, self.size_bytes):
            brackets_df = F.broadcast(self.table)
        else:
            brackets_df = self.table.selectExpr(
                "*", f"explode(sequence(0, {self.salts - 1})) AS salt"
            )
            df = df.selectExpr("*", f"spark_partition_id() % {self.salts} AS salt")
            brackets_df, join_keys = brackets_df.hint("merge"), [*join_keys, "salt"]
        aliases = {name: f"bracket_{name}" for name in join_keys}
        join_condition = " AND ".join(
            f"{quoted(old)} <=> {quoted(new)}" for old, new in aliases.items()
        )
        joined_df = df.join(
            brackets_df.withColumnsRenamed(aliases), F.expr(join_condition), how
        )
        return joined_df.drop("salt", *aliases.values())


def _with_positions(counts_df: DataFrame, positions: Mapping[str, str]) -> DataFrame:
    return with_sql_columns(
        counts_df, {f"{name}_position": sql for name, sql in positions.items()}
    )


def _in_bracket_expr(name: str) -> str:
    return f"(value > {name}_low AND value < {name}_high)"


def _unbounded_brackets(positions: Mapping[str, str]) -> dict[str, str]:
    bounds = {"low": double(-math.inf), "high": double(math.inf)}
    return {
        f"{name}_{side}": bound for name in positions for side, bound in bounds.items()
    }


def _value_at_rank_expr(name: str) -> str:
    """Return SQL for the interpolated value at the named position.

    A rank outside its bracket's collected values falls among the ties at one of the bounds.
    """

    def value_at(rank: str) -> str:
        index = f"({rank} - {name}_skipped)"
        return f"""
            CASE WHEN {index} < 0 THEN {name}_low
                 WHEN {index} >= size(kept) THEN {name}_high
                 ELSE least(greatest(get(kept, int({index})), {name}_low), {name}_high) END"""

    position = f"{name}_position"
    value = interpolate(
        value_at(f"floor({position})"), value_at(f"ceil({position})"), f"{position} % 1"
    )
    return f"IF(value_count > 0, {value}, NULL)"


def _find_brackets(
    frame: DataFrame,
    columns: Sequence[str],
    positions: Mapping[str, str],
    keys: Sequence[str],
    sortable_values: int,
) -> _Brackets | None:
    """Find brackets narrow enough to sort for each large group; return None if no group is large."""
    large_groups_df = frame.groupBy(*keys).count().filter(f"count > {sortable_values}")
    group_count, max_group_size = large_groups_df.selectExpr(
        "count(*)", "max(count)"
    ).first()
    if not group_count:
        return None
    brackets = _Brackets(
        materialize(large_groups_df.drop("count")),
        keys,
        size_bytes=group_count * len(columns) * _BRACKET_BYTES,
        salts=min(max_group_size // sortable_values, _MAX_SALTS),
    )
    values_df = unpivot_measures(
        brackets.join_to(frame, "inner") if keys else frame, columns, keys
    )
    for iteration in range(
        math.ceil(math.log(max_group_size / sortable_values, _SHRINK_FACTOR))
    ):
        bracketed_df = brackets.join_to(values_df, "inner") if iteration else values_df
        narrowed_df = _narrow_brackets(
            bracketed_df, positions, keys, is_first=iteration == 0
        )
        brackets = brackets._replace(table=materialize(narrowed_df))
    return brackets


def _narrow_brackets(
    values_df: DataFrame,
    positions: Mapping[str, str],
    keys: Sequence[str],
    is_first: bool,
) -> DataFrame:
    """Sketch the values inside each bracket and tighten its bounds around the target rank.

    On the first pass all brackets are unbounded, so their sketches are identical and Spark
    computes only one.
    """
    if is_first:
        values_df = with_sql_columns(values_df, _unbounded_brackets(positions))
    count_exprs = dict(_COUNT_EXPRS)
    grid_exprs = {}
    bounds = {}
    for name in positions:
        grid_exprs[f"{name}_grid"] = value_expr = (
            "value" if is_first else f"IF({_in_bracket_expr(name)}, value, NULL)"
        )
        count_exprs[f"{name}_below"] = f"count_if(value <= {name}_low)"
        count_exprs[f"{name}_inside"] = f"count({value_expr})"
        # Pad by two ranks to cover both interpolation endpoints, and by two steps for grid error.
        steps_per_rank = f"{_GRID_STEPS} / greatest({name}_inside, 1)"
        low = f"floor(({name}_position - {name}_below - 2) * {steps_per_rank}) - 2"
        high = f"ceil(({name}_position - {name}_below + 2) * {steps_per_rank}) + 2"
        steps = {
            "low": f"least(greatest({low}, -1), {_GRID_STEPS})",
            "high": f"least(greatest({high}, 0), {_GRID_STEPS + 1})",
        }
        for side, step in steps.items():
            bounds[f"{name}_{side}"] = (
                f"coalesce(get({name}_grid, int({step})), {name}_{side})"
            )
    sketches_df = _sketch_quantiles(
        values_df, [*keys, "measure", *bounds], grid_exprs, count_exprs
    )
    return _with_positions(sketches_df, positions).select(
        *keys, "measure", *to_aliased_columns(bounds)
    )
