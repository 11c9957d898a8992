import json
import math

import numpy as np
import pytest

from seedsift.errors import DataError, NotFittedError, SchemaError
from seedsift.operators.encoding import LabelEncoding
from seedsift.operators.preprocessing import Preprocessor, fit_transform
from seedsift.plans import preparation
from seedsift.runtime import local_frame
from seedsift.sources.tables import read_table
from tests.support import assert_same_rows

SCHEMA = "a double, b double"


@pytest.fixture(scope="module")
def train(spark):
    return local_frame(spark, [(1, 2), (None, 4), (3, 6), (math.inf, math.nan)], SCHEMA)


def test_missing_values_are_imputed_with_train_median(spark, train):
    preprocessor = Preprocessor.fit(train, ["a", "b"], clip=None, scaling=False)
    test_df = local_frame(spark, [(100, 8), (None, -math.inf)], SCHEMA)
    assert preprocessor.transform(test_df).collect() == [(100, 8), (2, 4)]


def test_clip_bounds_are_computed_after_imputation(spark, train):
    preprocessor = Preprocessor.fit(train, ["a", "b"], clip=(0.25, 0.75))
    assert preprocessor.transform(
        local_frame(spark, [(100, -8)], SCHEMA)
    ).collect() == [(2.25, 3.5)]


def test_scaled_train_features_have_zero_mean_and_unit_population_std(train):
    scaled = np.array(fit_transform(train, ["a", "b"], scaled=True).collect())
    assert scaled.mean(axis=0) == pytest.approx(0) and scaled.std(
        axis=0
    ) == pytest.approx(1)


def test_scaling_handles_values_whose_squares_overflow(spark):
    extreme_df = local_frame(spark, [(1e300, 1e308), (-1e300, 1.5e308)], SCHEMA)
    scaled = fit_transform(extreme_df, ["a", "b"], clip=None, scaled=True).collect()
    assert_same_rows(scaled, [(1.0, -1.0), (-1.0, 1.0)])


def test_transform_requires_fit_and_matching_schema(spark, train, tmp_path):
    with pytest.raises(NotFittedError):
        Preprocessor().transform(train)
    with pytest.raises(NotFittedError):
        Preprocessor.load(spark, str(tmp_path))
    preprocessor = Preprocessor.fit(train, ["a", "b"], scaling=False)
    with pytest.raises(NotFittedError):
        preprocessor.transform(train, scaled=True)
    for mismatched_columns in (["b", "a"], ["a"], ["a", "b", "a AS c"]):
        with pytest.raises(SchemaError):
            preprocessor.transform(train.selectExpr(mismatched_columns))


def _within_rank_error(
    values: np.ndarray, estimate: float, fraction: float, relative_error: float
) -> bool:
    below = np.sum(values < estimate)
    at_or_below = np.sum(values <= estimate)
    tolerance = relative_error * len(values) + 1
    return (
        below <= fraction * len(values) + tolerance
        and at_or_below >= fraction * len(values) - tolerance
    )


def test_high_cardinality_labels_get_consecutive_indices_across_partitions(spark):
    labels_df = spark.range(120_000).selectExpr("sha2(string(id), 256) AS class_label")
    encoding = LabelEncoding.fit(labels_df)
    assert encoding.mapping.rdd.getNumPartitions() > 1
    indices = (
        encoding.mapping.toArrow().sort_by("class_label")["class_index"].to_pylist()
    )
    assert indices == list(range(120_000))


def test_strict_encoding_error_includes_unseen_label(spark, small_dir):
    with pytest.raises(DataError, match="MIXED"):
        preparation.encode_labels(spark, small_dir, strict=True)
