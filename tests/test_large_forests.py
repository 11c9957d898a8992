"""Tests for training and scoring random forests without collecting their trees to the driver."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier

from seedsift.models import branches, forest
from seedsift.models.base import TrainingSet
from seedsift.models.forest import ForestModel, RandomForest
from tests.test_models import (
    FEATURES,
    HELD_OUT,
    TRAIN,
    _predict_probabilities,
    _make_frame,
    _make_training_set,
)


@pytest.fixture
def in_branches(monkeypatch):
    """Force distributed training on a small dataset, with several levels above the branches."""
    monkeypatch.setattr(forest, "MAX_DRIVER_NODES", 0)
    monkeypatch.setattr(branches, "BRANCH_ROWS", 200)


def test_large_forest_trains_on_all_rows_on_executors(spark, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("on the driver")
    )
    train_df = spark.range(150_000).selectExpr(
        "id AS row_id", "int(id % 2) AS class_index", "double(id % 2) AS x"
    )
    model = RandomForest(trees=8).fit(TrainingSet(train_df, 150_000, ("x",), 2))
    # Each tree removes all Gini impurity, which is 0.5 per bootstrapped row.
    assert model.gains.sum() == pytest.approx(8 * 150_000 / 2, rel=0.005)
    assert (
        model.predict(train_df).filter("predicted_index = class_index").count()
        == 150_000
    )


def test_distributed_forest_approximates_spark_ml(spark, request, tmp_path):
    data = _make_training_set(spark, *TRAIN)
    held_out_df = _make_frame(spark, *HELD_OUT)
    expected = RandomForest(trees=64).fit(data)
    request.getfixturevalue("in_branches")
    model = RandomForest(trees=64).fit(data)
    probabilities = _predict_probabilities(model, held_out_df)
    assert (
        np.abs(probabilities - _predict_probabilities(expected, held_out_df)).mean()
        < 0.02
    )
    assert model.gains == pytest.approx(expected.gains, abs=0.03 * expected.gains.sum())
    assert model.gains.sum() == pytest.approx(expected.gains.sum(), rel=0.03)
    reloaded = ForestModel.load(
        spark, str(tmp_path), FEATURES, model.save(str(tmp_path))
    )
    assert np.array_equal(_predict_probabilities(reloaded, held_out_df), probabilities)


def test_predictions_are_independent_of_batching_and_row_order(
    spark, in_branches, monkeypatch
):
    data = _make_training_set(spark, *TRAIN)
    learner = RandomForest(trees=6, depth=4)
    expected = _predict_probabilities(learner.fit(data), data.rows)
    monkeypatch.setattr(
        branches, "_BATCH_ROWS", 3000 // spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(branches, "_SLICE_BLOCKS", 2)
    shuffled = replace(data, rows=data.rows.repartition(5, "noise"))
    model = learner.fit(shuffled)
    assert np.array_equal(_predict_probabilities(model, shuffled.rows), expected)
    assert (
        model.node_count < 6 * 2**5
        and model.predict(data.rows.limit(0)).collect() == []
    )


def test_heavily_duplicated_point_becomes_leaf_without_skewed_group(spark, in_branches):
    x = np.concatenate([np.full((600, 4), 9.0), TRAIN[0][:300]])
    labels = np.concatenate([[0] * 450, [1] * 150, TRAIN[1][:300]])
    model = RandomForest(trees=40).fit(_make_training_set(spark, x, labels))
    duplicate_point_df = _make_frame(spark, x[:1], labels[:1])
    assert _predict_probabilities(model, duplicate_point_df)[0] == pytest.approx(
        [0.75, 0.25, 0], abs=0.02
    )


def test_branch_histograms_are_sized_to_classes_present(monkeypatch):
    histogram_widths = []
    original_best_splits = branches._best_splits

    def record_and_split(counts):
        histogram_widths.append(counts.shape[1])
        return original_best_splits(counts)

    monkeypatch.setattr(branches, "_best_splits", record_and_split)
    rng = np.random.default_rng(0)
    labels = rng.choice([1, 4, 6], 128)
    # No two rows share a bin, so every leaf becomes pure.
    binned_data = np.int8(
        [*(rng.permutation(128) for _ in range(4)), labels, np.ones(128)]
    )
    compressed_block = (
        pa.compress(binned_data.tobytes(), "zstd", asbytes=True),
        binned_data.size,
    )
    grower = branches.BranchGrower(4, class_count=7, depth=128, bins=128, seed=0)
    *_, gains, _ = grower._grow([branches._NodePath(0)], (0, [compressed_block]))
    assert set(histogram_widths) == {2, 3}
    assert sum(gains) == pytest.approx(128 - (np.bincount(labels) ** 2).sum() / 128)
