import numpy as np
import pytest

from seedsift.operators.quantiles import (
    at_filled_quantile,
    at_quantile,
    exact_quantiles,
)
from seedsift.runtime import local_frame
from tests.support import assert_same_rows

FRACTIONS = {"lowest": 0.0, "tail": 0.005, "middle": 0.5, "upper": 0.9, "highest": 1.0}
COLUMNS = ("smooth", "tied", "spiked", "sparse", "wide")


def _make_group_values(size: int, rng: np.random.Generator) -> np.ndarray:
    smooth = rng.normal(size=size)
    spiked = np.where(rng.random(size) < 0.6, 0.25, smooth)
    sparse = np.where(rng.random(size) < 0.9, np.nan, smooth)
    wide = smooth * 10.0 ** rng.integers(-200, 200, size)
    return np.column_stack([smooth, rng.integers(0, 3, size), spiked, sparse, wide])


@pytest.fixture(scope="module")
def groups() -> dict:
    rng = np.random.default_rng(1)
    sizes = {"hot": 30_000, None: 400, "just large": 61, "small": 7, "two": 2, "one": 1}
    return {key: _make_group_values(size, rng) for key, size in sizes.items()}


@pytest.fixture(scope="module")
def frame(spark, groups):
    rows = (
        (key, *(None if np.isnan(value) else value for value in row))
        for key, values in groups.items()
        for row in values
    )
    schema = ", ".join(["key string", *(f"{name} double" for name in COLUMNS)])
    return local_frame(spark, rows, schema).repartition(5).checkpoint()


def _expected_quantiles(groups: dict, filled: bool) -> list[tuple]:
    rows = []
    for key, values in groups.items():
        for name, column in zip(COLUMNS, values.T):
            non_null = column[~np.isnan(column)]
            quantiles = [None] * len(FRACTIONS)
            if len(non_null):
                input_values = (
                    np.nan_to_num(column, nan=np.median(non_null))
                    if filled
                    else non_null
                )
                quantiles = np.quantile(input_values, list(FRACTIONS.values())).tolist()
            rows.append(
                (key, name, len(non_null), len(column) - len(non_null), *quantiles)
            )
    return rows


@pytest.mark.parametrize(
    "sortable_values", [100_000, 1_000, 60], ids=["0 passes", "1", "2"]
)
@pytest.mark.parametrize("position", [at_quantile, at_filled_quantile])
def test_quantiles_are_exact_regardless_of_refinement_pass_count(
    frame, groups, position, sortable_values
):
    positions = {name: position(fraction) for name, fraction in FRACTIONS.items()}
    actual_df = exact_quantiles(
        frame, COLUMNS, positions, ["key"], sortable_values=sortable_values
    )
    assert_same_rows(
        actual_df.collect(),
        _expected_quantiles(groups, filled=position is at_filled_quantile),
    )


def test_quantile_bounds_do_not_require_broadcast(frame, groups, no_broadcasts):
    positions = {name: at_quantile(fraction) for name, fraction in FRACTIONS.items()}
    actual_df = exact_quantiles(
        frame, COLUMNS, positions, ["key"], sortable_values=1_000
    )
    assert_same_rows(actual_df.collect(), _expected_quantiles(groups, filled=False))


def test_sorted_value_count_per_group_stays_within_limit(frame):
    extra_aggs = {"sorted_values": "count_if(is_kept)"}
    actual_df = exact_quantiles(
        frame, COLUMNS, {"middle": at_quantile(0.5)}, [], extra_aggs, 200
    )
    assert max(row.sorted_values for row in actual_df.collect()) <= 200
