"""Test quantile selection for a few groups and sketch merging against Spark-computed results."""

import numpy as np
import pyarrow as pa
import pytest

from seedsift.operators import quantiles, selection
from seedsift.operators.quantiles import (
    at_filled_quantile,
    at_quantile,
    exact_quantiles,
)

COLUMNS = ("smooth", "ties", "gaps", "empty")
POSITIONS = {
    "least": at_quantile(0),
    "middle": at_quantile(0.5),
    "top": at_filled_quantile(0.995),
}


@pytest.mark.parametrize("sortable_values", [40, 100_000])
def test_selection_matches_sort_based_quantiles(spark, monkeypatch, sortable_values):
    monkeypatch.setattr(selection, "_PIVOTS", 32)
    df = spark.range(6000, numPartitions=3).selectExpr(
        "CASE WHEN id = 0 THEN 'single' WHEN id % 3 > 0 THEN 'large' END AS kind",
        *("sin(id) * id AS smooth", "double(id % 4) AS ties"),
        *("IF(id % 5 = 0, NULL, cos(id)) AS gaps", "double(NULL) AS empty"),
    )
    actual_df = selection.quantiles_of_few_groups(
        df, COLUMNS, POSITIONS, ["kind"], sortable_values
    )
    expected_df = exact_quantiles(df, COLUMNS, POSITIONS, ["kind"])
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_merged_grids_match_weighted_percentiles(spark):
    grids = [
        *np.sort(np.random.default_rng(0).normal(size=(3, 40)).round(1)).tolist(),
        None,
    ]
    sketches = pa.table({"grid": grids, "weight": [1, 7, 300, 0]})
    points_df = spark.createDataFrame(sketches).selectExpr(
        "explode(grid) AS point", "weight"
    )
    expected = points_df.selectExpr(
        f"percentile(point, {quantiles._GRID}, weight)"
    ).first()
    assert quantiles._merge_quantile_grids(*sketches.columns).to_pylist() == list(
        expected
    )
