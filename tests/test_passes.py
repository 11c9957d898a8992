"""Tests for the efficiency of training passes in the iterative learners."""

import gc
from dataclasses import replace

import numpy as np
import pytest

from seedsift.models import boosting, logistic, passes
from seedsift.models.boosting import BoostedTrees, Trees
from seedsift.operators.points import to_bins
from tests.test_models import HELD_OUT, TRAIN, _make_frame, _make_training_set


def _record_passes(monkeypatch) -> list[tuple]:
    """Return a list that records the first dataset's (state, total) on each subsequent pass."""
    recorded = []
    original_sum = passes.TrainingBlockCache.sum

    def sum_spy(self, states, measure):
        totals = original_sum(self, states, measure)
        recorded.append((states[0], totals[0]))
        return totals

    monkeypatch.setattr(passes.TrainingBlockCache, "sum", sum_spy)
    return recorded


def test_rows_are_cached_in_few_blocks_with_train_rows_first(spark):
    dataset = replace(
        _make_training_set(spark, *TRAIN), validation=_make_frame(spark, *HELD_OUT)
    )
    with passes.TrainingBlockCache([dataset] * 3) as cache:
        indexed_blocks = cache.blocks.collect()
        assert len(indexed_blocks) < 3 + cache.blocks.getNumPartitions()
    for dataset_index in range(3):
        blocks = [block for index, block in indexed_blocks if index == dataset_index]
        splits = zip(*(np.split(block.x[0], [block.train_count]) for block in blocks))
        for split, (x, _) in zip(splits, (TRAIN, HELD_OUT), strict=True):
            assert sorted(np.concatenate(split)) == sorted(x[:, 0])


def test_boosting_builds_histogram_for_smaller_child_of_each_split(spark, monkeypatch):
    recorded, (x, labels) = _record_passes(monkeypatch), (
        array[:500] for array in TRAIN
    )
    model = BoostedTrees(epochs=5, depth=2, learning_rate=1).fit(
        _make_training_set(spark, x, labels)
    )
    levels = [level for level, _ in recorded[:-1] if level.depth]
    assert len(levels) == 5
    for level in levels:
        for k, node_indices in enumerate(
            level.growing.places(to_bins(x.T, model.edges), 1)
        ):
            assert level.counted[k, node_indices].sum() <= 250


def test_vectorized_node_assignment_matches_tree_traversal():
    rng = np.random.default_rng(0)
    bins = rng.integers(128, size=(5, 300), dtype=np.int8)
    trees = Trees(
        rng.integers(5, size=(2, 256)), rng.integers(128, size=(2, 256)), None
    )
    nodes = np.ones((2, 300), int)
    tree_indices = np.arange(2)[:, None]
    for depth in range(1, 9):
        values = bins[trees.feature[tree_indices, nodes], np.arange(300)]
        nodes = 2 * nodes + (values > trees.threshold[tree_indices, nodes])
        assert np.array_equal(list(trees.places(bins, depth)), nodes - 2**depth)


def test_converged_class_computes_loss_but_skips_hessian(spark, monkeypatch):
    recorded = _record_passes(monkeypatch)
    model = logistic.LogisticRegression(epochs=14).fit(
        _make_training_set(spark, *TRAIN)
    )
    (_, (first,)), (_, (last,)) = recorded[0], recorded[-1]
    assert first[4:].any() and not last[4:].any()
    assert (
        model.losses[-1].train_loss == last[0] / 900 and model.objectives.min() > 0.05
    )


def test_gradients_are_computed_once_per_epoch_regardless_of_depth(spark):
    rows_read = spark.sparkContext.accumulator(0)

    class CountingBoostedTrees(BoostedTrees):
        def _gradients(self, row_salts, block):
            rows_read.add(block.train_count)
            return super()._gradients(row_salts, block)

    CountingBoostedTrees(epochs=3, depth=4).fit(_make_training_set(spark, *TRAIN))
    assert rows_read.value == 3 * 900


@pytest.mark.parametrize("feature_count", [1, 4, 5])
def test_paired_feature_histograms_match_per_feature_histograms(feature_count):
    rng = np.random.default_rng(0)
    x = rng.integers(128, size=(feature_count, 500), dtype=np.int8)
    weights = rng.integers(2**24, size=(2, 500)) / 2**24
    histograms = np.zeros((2, feature_count, 128), complex)
    boosting._accumulate_root_histograms(
        boosting._Gradients(None, x, np.complex64(weights * 1j)), histograms
    )
    expected = [
        [np.bincount(bins, row_weights, 128) * 1j for bins in x]
        for row_weights in weights
    ]
    assert np.array_equal(histograms, expected)


def test_workers_exclude_loaded_modules_from_gc_scans(spark):
    def is_module_scanned(_, block):
        return np.array([[float(any(obj is vars(passes) for obj in gc.get_objects()))]])

    with passes.TrainingBlockCache([_make_training_set(spark, *TRAIN)]) as cache:
        assert cache.sum({0: None}, is_module_scanned)[0].tolist() == [[0]]


@pytest.mark.parametrize(
    "learner",
    [logistic.LogisticRegression(epochs=6), BoostedTrees(epochs=3, depth=2)],
    ids=["logistic", "boosting"],
)
def test_fit_all_shares_passes_across_feature_sets_and_matches_separate_fits(
    spark, learner, monkeypatch
):
    full_dataset = _make_training_set(spark, *TRAIN)
    datasets = [replace(full_dataset, features=full_dataset.features[:3]), full_dataset]
    expected_models = [learner.fit(dataset) for dataset in datasets]
    recorded = _record_passes(monkeypatch)
    for (model, seconds), expected in zip(
        learner.fit_all(datasets), expected_models, strict=True
    ):
        assert model.features == expected.features and seconds > 0
        assert model.save("") == expected.save("") and model.losses == expected.losses
    assert len(recorded) == 7


@pytest.mark.parametrize("depth", [1, 3, 6, 8])
def test_trees_reuse_split_comparisons_without_changing_leaf_assignments(
    depth, monkeypatch
):
    rng = np.random.default_rng(0)
    shape = (40, 2**depth)
    bins = rng.integers(4, size=(3, 301), dtype=np.int8)
    thresholds = rng.choice([0, 1, 2, 127], shape)
    trees = Trees(rng.integers(3, size=shape), thresholds, rng.random(shape))
    calls, original_packbits = [], np.packbits
    monkeypatch.setattr(
        np, "packbits", lambda mask: calls.append(1) or original_packbits(mask)
    )
    assert np.array_equal(list(trees.leaves(bins)), list(trees.places(bins, depth)))
    assert len(calls) <= 3 * 4
