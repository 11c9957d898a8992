"""Train a classifier from the raw splits, or inspect the fitted model.

Each ``train_`` job saves a bundle under ``models/`` and the result row and diagnostics under
``results/``, and returns predictions for every row. If there are no training rows, every job in
this module returns an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seedsift.experiments import diagnostics
from seedsift.experiments.trials import (
    SCORING_REPEATS,
    Trial,
    measure_costs,
    build_result_table,
)
from seedsift.models.registry import (
    BOOSTING,
    FOREST,
    KNN,
    LOGISTIC,
    NAIVE_BAYES,
    ModelSpec,
)
from seedsift.plans.preparation import load_splits
from seedsift.runtime import (
    run_in_parallel,
    local_frame,
    materialize,
    resolve_output_dir,
)
from seedsift.schema import IS_TRAIN, LABEL
from seedsift.sources.tables import write_table

_PREDICTION_SCHEMA = f"""
    row_id bigint, split string, {LABEL} string, predicted_label string,
    probabilities array<double>"""


def train_model(
    spark: SparkSession,
    data_dir: str,
    spec: ModelSpec,
    output: str | None = None,
    *,
    engineered: bool = True,
    repeats: int = SCORING_REPEATS,
) -> DataFrame:
    """Fit, save, benchmark and evaluate one model, and return predictions for every row."""
    splits = load_splits(spark, data_dir, scaling=spec.scaled)
    if not splits.classes:
        return local_frame(spark, [], _PREDICTION_SCHEMA)
    output = resolve_output_dir(spark, output, "train")
    results_dir = f"{output}/results"
    trial = Trial.fit(spec, splits if engineered else splits.without_derived_features())
    predictions_df = write_table(trial.classify(), output, f"predictions/{spec.key}")
    confusion_df = materialize(trial.confusions(predictions_df))
    costs = measure_costs([trial], f"{output}/models", repeats)
    diagnostics.write_result_file(
        build_result_table(confusion_df, costs), f"{results_dir}/result_{spec.key}.csv"
    )
    diagnostics.write_diagnostics([trial], confusion_df, results_dir)
    if spec.iterative_loss:
        diagnostics.write_loss_history(
            [trial], f"{results_dir}/loss_history_{spec.key}.csv"
        )
    return predictions_df


def train_gaussian_nb(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train Gaussian naive Bayes and classify every row."""
    return train_model(spark, data_dir, NAIVE_BAYES, output).drop("probabilities")


def train_knn(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train distance-weighted k-NN with k=7 and classify every row."""
    return train_model(spark, data_dir, KNN, output).drop("probabilities")


def train_logistic_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the logistic regression baseline and predict class probabilities for every row."""
    return train_model(spark, data_dir, LOGISTIC, output)


def train_random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the random forest and predict class probabilities for every row."""
    return train_model(spark, data_dir, FOREST, output)


def train_boosted_trees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the boosted trees and predict class probabilities for every row."""
    return train_model(spark, data_dir, BOOSTING, output)


def fit_trials(spark: SparkSession, data_dir: str, *specs: ModelSpec) -> list[Trial]:
    """Fit models on the same splits. Return an empty list if there are no training rows.

    Non-iterative models are fitted in parallel, then iterative models sequentially. Otherwise,
    each short iteration would queue behind the long tasks of other fits, and the training data
    would be cached only on the executors free at the time, slowing every remaining iteration.
    """
    splits = load_splits(spark, data_dir, scaling=any(spec.scaled for spec in specs))
    if not splits.classes:
        return []
    fit_trial = partial(Trial.fit, splits=splits)
    parallel_trials = iter(
        run_in_parallel(
            spark, fit_trial, [spec for spec in specs if not spec.iterative_loss]
        )
    )
    return [
        fit_trial(spec) if spec.iterative_loss else next(parallel_trials)
        for spec in specs
    ]


def _loss_curve(spark: SparkSession, data_dir: str, spec: ModelSpec) -> DataFrame:
    trials = fit_trials(spark, data_dir, spec)
    rows = ((spec.key, *loss) for trial in trials for loss in trial.bundle.model.losses)
    return local_frame(
        spark, rows, "model_key string, epoch int, train_loss double, val_loss double"
    )


def logistic_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-epoch training and validation log loss for logistic regression."""
    return _loss_curve(spark, data_dir, LOGISTIC)


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-epoch training and validation log loss for the boosted trees."""
    return _loss_curve(spark, data_dir, BOOSTING)


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by normalised split gain for the random forest and the boosted trees."""
    rows = (
        (trial.model_key, feature, importance, rank)
        for trial in fit_trials(spark, data_dir, FOREST, BOOSTING)
        for rank, (feature, importance) in enumerate(
            trial.bundle.model.importances(), start=1
        )
    )
    schema = "model_key string, feature string, importance double, importance_rank int"
    return local_frame(spark, rows, schema)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged one-vs-rest coefficients, or no rows with fewer than two classes."""
    splits, rows = load_splits(spark, data_dir), []
    if len(splits.classes) > 1:
        model = Trial.fit(LOGISTIC.tuned(stop_early=True), splits).bundle.model
        class_counts = dict(
            splits.rows.filter(IS_TRAIN).groupBy(LABEL).count().collect()
        )
        rows = [
            (label, class_counts[label], intercept, weights, objective)
            for label, (*weights, intercept), objective in zip(
                splits.classes, model.coefficients, model.objectives, strict=True
            )
        ]
    schema = f"""
        {LABEL} string, class_rows bigint, intercept double, weights array<double>,
        objective double"""
    return local_frame(spark, rows, schema)
