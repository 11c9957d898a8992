"""Tests for the learners on small synthetic training sets."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression as SparkLogisticRegression
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from seedsift.errors import DataError, NotFittedError
from seedsift.models import boosting, passes
from seedsift.models.base import Model, TrainingSet
from seedsift.models.boosting import BoostedTrees
from seedsift.models.forest import RandomForest
from seedsift.models.gaussian_nb import GaussianNB, class_moments
from seedsift.models.knn import NearestNeighbors
from seedsift.models.logistic import LogisticRegression
from seedsift.models.registry import MODEL_SPECS
from seedsift.runtime import local_frame

FEATURES = ("x0", "x1", "noise", "constant")
LEARNERS = [
    GaussianNB(),
    NearestNeighbors(),
    LogisticRegression(epochs=15),
    RandomForest(trees=20, batch_trees=8),
    BoostedTrees(epochs=12, depth=3, learning_rate=0.3),
]


def _make_blobs(num_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate three overlapping classes with two informative features, one noise, one constant."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 3, num_rows)
    centers = np.array([[0, 0, 0], [3.5, 0, 0], [0, 3.5, 0]])
    points = centers[labels] + rng.normal(size=(num_rows, 3))
    return np.column_stack([points, np.zeros(num_rows)]), labels


def _make_frame(spark, x, labels):
    schema = ", ".join(
        ["row_id bigint, class_index int", *(f"{name} double" for name in FEATURES)]
    )
    return local_frame(
        spark,
        ((row_id, label, *row) for row_id, (row, label) in enumerate(zip(x, labels))),
        schema,
    )


def _make_training_set(spark, x, labels, class_count: int = 3) -> TrainingSet:
    return TrainingSet(
        _make_frame(spark, x, labels).coalesce(2), len(x), FEATURES, class_count
    )


def _predict_probabilities(model: Model, df) -> np.ndarray:
    predictions = sorted(model.predict(df).collect())
    probabilities = np.array([row.probabilities for row in predictions])
    assert [row.predicted_index for row in predictions] == probabilities.argmax(
        axis=1
    ).tolist()
    assert probabilities.min() >= 0 and np.allclose(
        probabilities.sum(axis=1), 1, rtol=0, atol=1e-12
    )
    return probabilities


def _log_loss(probabilities: np.ndarray, labels: np.ndarray) -> float:
    return -np.log(probabilities[np.arange(len(labels)), labels]).mean()


TRAIN = _make_blobs(900, seed=1)
HELD_OUT = _make_blobs(600, seed=2)


@pytest.fixture(scope="module")
def data(spark) -> TrainingSet:
    return replace(
        _make_training_set(spark, *TRAIN),
        validation=_make_frame(spark, *HELD_OUT).coalesce(2),
    )


def test_registry_lists_expected_model_specs():
    assert [(spec.key, spec.scaled, spec.iterative_loss) for spec in MODEL_SPECS] == [
        ("logistic_regression", True, True),
        ("knn", True, False),
        ("random_forest", False, False),
        ("boosted_trees", False, True),
        ("handmade_gnb", False, False),
    ]


def test_rejects_empty_training_set(spark):
    with pytest.raises(DataError, match="no train rows"):
        _make_training_set(spark, [], [])


@pytest.mark.parametrize(
    "learner", LEARNERS, ids=lambda learner: type(learner).__name__
)
class TestEveryLearner:
    def test_generalises_and_round_trips_through_save_and_load(
        self, spark, data, learner, tmp_path
    ):
        model = learner.fit(data)
        probabilities = _predict_probabilities(model, data.validation)
        assert np.mean(probabilities.argmax(axis=1) == HELD_OUT[1]) > 0.9
        reloaded = type(model).load(
            spark, str(tmp_path), FEATURES, model.save(str(tmp_path))
        )
        assert np.array_equal(
            _predict_probabilities(reloaded, data.validation), probabilities
        )

    def test_handles_single_training_row(self, spark, data, learner):
        model = learner.fit(_make_training_set(spark, TRAIN[0][:1], [0], class_count=1))
        assert (_predict_probabilities(model, data.validation) == 1).all()

    def test_never_predicts_class_absent_from_training_set(self, spark, data, learner):
        model = learner.fit(_make_training_set(spark, TRAIN[0], TRAIN[1] // 2 * 2))
        assert set(_predict_probabilities(model, data.validation).argmax(axis=1)) == {
            0,
            2,
        }


def test_naive_bayes_probabilities_are_finite_when_all_likelihoods_underflow(
    spark, data
):
    outliers_df = _make_frame(spark, [[1e5, 0, 0, 0], [1e200, 0, 0, 0]], [0, 0])
    assert np.isfinite(
        _predict_probabilities(GaussianNB().fit(data), outliers_df)
    ).all()


def test_naive_bayes_predict_raises_when_not_fitted(data):
    empty_df = data.rows.limit(0).selectExpr("*", "'A' AS class_label")
    _, model = GaussianNB().fit_moments(
        class_moments(empty_df, FEATURES, ["class_label"]), FEATURES
    )
    with pytest.raises(NotFittedError):
        model.predict(data.rows)


def test_knn_gives_exact_matches_all_weight_and_breaks_ties_by_class_index(spark):
    x = [[0, 0, 0, 0], [0, 0, 0, 0], [1e-9, 0, 0, 0], [4, 0, 0, 0]]
    model = NearestNeighbors().fit(_make_training_set(spark, x, [2, 1, 0, 0]))
    assert _predict_probabilities(model, _make_frame(spark, x[:1], [0])).tolist() == [
        [0, 0.5, 0.5]
    ]


def test_logistic_regression_converges_to_spark_ml_optimum(data):
    model = LogisticRegression(stop_early=True).fit(data)
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        data.rows
    )
    estimator = SparkLogisticRegression(
        regParam=0.0001, standardization=False, tol=1e-12
    )
    expected = estimator.fit(
        assembled_df.selectExpr("features", "double(class_index = 1) AS label")
    )
    assert model.coefficients[1] == pytest.approx(
        [*expected.coefficients, expected.intercept], abs=1e-3
    )
    assert model.objectives[1] == pytest.approx(
        expected.summary.objectiveHistory[-1], abs=1e-9
    )


@pytest.mark.parametrize("learner", LEARNERS[2::2], ids=["logistic", "boosting"])
class TestIterativeLearners:
    def test_recorded_losses_match_model_after_each_epoch(self, data, learner):
        full_model = learner.fit(data)
        two_epoch_model = replace(learner, epochs=2).fit(data)
        assert [loss.epoch for loss in full_model.losses] == list(
            range(1, learner.epochs + 1)
        )
        for model, loss in (
            (two_epoch_model, full_model.losses[1]),
            (full_model, full_model.losses[-1]),
        ):
            train_loss = _log_loss(_predict_probabilities(model, data.rows), TRAIN[1])
            val_loss = _log_loss(
                _predict_probabilities(model, data.validation), HELD_OUT[1]
            )
            assert (loss.train_loss, loss.val_loss) == pytest.approx(
                (train_loss, val_loss)
            )
        assert (
            full_model.losses[-1].train_loss
            < full_model.losses[1].train_loss
            < full_model.losses[0].train_loss
        )

    def test_train_loss_is_independent_of_validation_partitioning_and_batch_fitting(
        self, spark, data, learner, monkeypatch
    ):
        baseline_model = learner.fit(data)
        training_sets = [
            _make_training_set(spark, *HELD_OUT),
            replace(data, validation=None),
        ]
        batch_results = learner.fit_all(training_sets)
        assert (
            batch_results[0].seconds != batch_results[1].seconds
            and batch_results[1].seconds > 0
        )
        monkeypatch.setattr(passes, "MAX_PARTITION_ROWS", 400)
        monkeypatch.setattr(boosting, "_EPOCHS_PER_CHECKPOINT", 3)
        for model in (batch_results[1].model, learner.fit(training_sets[1])):
            assert all(loss.val_loss is None for loss in model.losses)
            assert [loss.train_loss for loss in model.losses] == pytest.approx(
                [loss.train_loss for loss in baseline_model.losses], rel=1e-10
            )


def _add_post_pass_hook(monkeypatch, hook) -> None:
    original_sum = passes.TrainingBlockCache.sum

    def sum_with_hook(*args):
        totals = original_sum(*args)
        hook(totals)
        return totals

    monkeypatch.setattr(passes.TrainingBlockCache, "sum", sum_with_hook)


def test_logistic_regression_scans_all_rows_every_epoch_unless_stopped_early(
    data, monkeypatch
):
    rows_read = []
    _add_post_pass_hook(monkeypatch, lambda totals: rows_read.append(totals[0][0, 2]))
    full_model = LogisticRegression().fit(data)
    assert rows_read == [900] * 101 and len(full_model.losses) == 100
    early_stopped_model = LogisticRegression(stop_early=True).fit(data)
    assert len(early_stopped_model.losses) == len(rows_read) - 102 < 20
    assert np.array_equal(early_stopped_model.coefficients, full_model.coefficients)


def test_boosting_recovers_from_cache_eviction(spark, data, monkeypatch):
    learner = BoostedTrees(epochs=7, depth=2)
    expected = learner.fit(data)

    def unpersist_all(_):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)

    _add_post_pass_hook(monkeypatch, unpersist_all)
    assert np.array_equal(learner.fit(data).trees.values, expected.trees.values)


def test_boosting_is_independent_of_tree_aggregation_depth(data, monkeypatch):
    learner = BoostedTrees(epochs=2, depth=2)
    expected = learner.fit(data)
    monkeypatch.setattr(passes, "MAX_PARTITION_ROWS", 150)
    monkeypatch.setattr(passes, "FAN_IN", 2)
    model = learner.fit(data)
    assert np.array_equal(model.trees.values, expected.trees.values)
    assert np.allclose(model.losses, expected.losses)


def test_unsplittable_training_set_does_not_affect_others_in_batch(spark, data):
    x, labels = TRAIN
    constant_set = _make_training_set(spark, np.ones_like(x), labels)
    learner = BoostedTrees(epochs=2, depth=3)
    leaf_only_model, full_model = (
        result.model for result in learner.fit_all([constant_set, data])
    )
    assert not leaf_only_model.gains.any()
    assert np.array_equal(full_model.trees.values, learner.fit(data).trees.values)


def test_boosting_matches_sequential_reference_implementation(data):
    learner = BoostedTrees(
        epochs=3, depth=3, learning_rate=0.5, row_share=1, feature_share=1
    )
    model, (x, labels) = learner.fit(data), TRAIN

    def fit_predict_tree(
        node_mask: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
    ):
        def score_node(mask: np.ndarray) -> float:
            return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

        left_masks = (
            x[:, j] <= edge
            for j in range(len(FEATURES))
            for edge in model.edges[j]
            if depth
        )
        splits = [
            (node_mask & left_mask, node_mask & ~left_mask) for left_mask in left_masks
        ]
        splits = [
            split
            for split in splits
            if min(hessians[mask].sum() for mask in split) >= 1
        ]
        best_split = max(
            splits, key=lambda split: sum(map(score_node, split)), default=()
        )
        if sum(map(score_node, best_split)) - score_node(node_mask) <= 1e-5:
            return (
                node_mask
                * -0.5
                * gradients[node_mask].sum()
                / (hessians[node_mask].sum() + 1)
            )
        return sum(
            fit_predict_tree(mask, gradients, hessians, depth - 1)
            for mask in best_split
        )

    margins = np.zeros((len(x), 3))
    probabilities = np.full((len(x), 3), 1 / 3)
    for _ in range(3):
        for k, class_probs in enumerate(probabilities.T):
            hessians = 2 * class_probs * (1 - class_probs)
            margins[:, k] += fit_predict_tree(
                np.ones(len(x), bool), class_probs - (labels == k), hessians, 3
            )
        probabilities = np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)
    assert _predict_probabilities(model, data.rows) == pytest.approx(
        probabilities, abs=1e-6
    )


def test_large_forest_chooses_root_splits_independently_per_tree(spark):
    # The labels are pure noise, so each tree's best split depends only on its bootstrap sample.
    x, labels = _make_blobs(24_000, seed=3)
    model = RandomForest(trees=40, depth=3).fit(
        _make_training_set(spark, x, labels[::-1])
    )
    roots = model.nodes.filter("node = 0").collect()
    assert sorted(root.tree for root in roots) == list(range(40))
    assert len({(root.feature, root.threshold) for root in roots}) > 20


def test_forest_predictions_from_saved_nodes_match_spark_ml(data, monkeypatch):
    spark_models = []
    original_fit = RandomForestClassifier.fit
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *args: spark_models.append(original_fit(*args)) or spark_models[-1],
    )
    model = RandomForest(trees=30, batch_trees=15).fit(data)
    assert (
        np.mean(_predict_probabilities(model, data.rows).argmax(axis=1) == TRAIN[1])
        > 0.99
    )
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        data.validation
    )
    batch_probabilities = [
        [
            row.probability
            for row in sorted(spark_model.transform(assembled_df).collect())
        ]
        for spark_model in spark_models
    ]
    assert _predict_probabilities(model, data.validation) == pytest.approx(
        np.mean(batch_probabilities, axis=0), abs=1e-6
    )


@pytest.mark.parametrize(("max_rows", "tolerance"), [(900, 0.02), (300, 0.15)])
def test_forest_gains_sum_to_total_impurity_decrease(spark, data, max_rows, tolerance):
    model = RandomForest(trees=40, max_rows=max_rows).fit(data)
    saved_nodes = (
        spark.read.parquet(*model.nodes.inputFiles()).select("nodeData.*").collect()
    )
    counts = np.array([node.impurityStats for node in saved_nodes])
    weighted_impurities = counts.sum(axis=1) - (counts**2).sum(axis=1) / counts.sum(
        axis=1
    )
    root_impurity = weighted_impurities[[node.id == 0 for node in saved_nodes]].sum()
    # Leaves can be impure: rows may share all bins, and siblings with equal predictions are merged.
    leaf_impurity = weighted_impurities[
        [node.leftChild < 0 for node in saved_nodes]
    ].sum()
    gini_impurity = 1 - ((np.bincount(TRAIN[1]) / 900) ** 2).sum()
    assert root_impurity == pytest.approx(40 * max_rows * gini_impurity, rel=tolerance)
    assert (
        model.gains.sum() == pytest.approx(root_impurity - leaf_impurity)
        and leaf_impurity < 0.03 * root_impurity
    )


def test_forest_is_independent_of_row_order(data):
    learner = RandomForest(trees=6)
    shuffled = replace(data, rows=data.rows.repartition(5, "noise"))
    original_probs, shuffled_probs = (
        _predict_probabilities(learner.fit(dataset), data.validation)
        for dataset in (data, shuffled)
    )
    assert np.array_equal(original_probs, shuffled_probs)


def test_forest_predicts_class_frequencies_for_duplicate_points(spark):
    x = np.concatenate([np.full((600, 4), 9.0), TRAIN[0][:300]])
    labels = np.concatenate([[0] * 450, [1] * 150, TRAIN[1][:300]])
    model = RandomForest(trees=40).fit(_make_training_set(spark, x, labels))
    duplicate_point_df = _make_frame(spark, x[:1], labels[:1])
    assert _predict_probabilities(model, duplicate_point_df)[0] == pytest.approx(
        [0.75, 0.25, 0], abs=0.02
    )


@pytest.mark.parametrize("learner", LEARNERS[3:], ids=["forest", "boosting"])
def test_importances_rank_informative_features_first(data, learner):
    names, importances = zip(*learner.fit(data).importances())
    assert set(names[:2]) == {"x0", "x1"} and names[-1] in ("constant", "noise")
    assert (
        sum(importances) == pytest.approx(1)
        and importances[names.index("constant")] == 0
    )
