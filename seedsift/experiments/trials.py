"""A trial is one model fitted on one feature set, with its scores and cost metrics."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from time import perf_counter
from typing import Self

from pyspark.sql import DataFrame

from seedsift.functions.sql import text, with_sql_columns
from seedsift.models.base import TrainingSet
from seedsift.models.bundle import ModelBundle
from seedsift.models.registry import ModelSpec
from seedsift.operators import metrics
from seedsift.operators.results import add_cost_metrics
from seedsift.operators.splits import PreparedSplits
from seedsift.runtime import local_frame, materialize, releasing_shuffles
from seedsift.schema import IS_TEST, IS_TRAIN, IS_VAL, LABEL

log = logging.getLogger(__name__)

SCORING_REPEATS = 20
TRIAL_KEYS = ("model_key", "engineered_features")
SCORE_COLUMNS = (
    *(f"{split}_{name}" for split in ("train", "test") for name in metrics.SCORES),
    "accuracy_gap",
    "macro_f1_gap",
)
COST_COLUMNS = (
    "train_seconds",
    "inference_seconds",
    "inference_ms_per_sample",
    "model_size_mb",
)

_COST_SCHEMA = """
    model_key string, engineered_features boolean, model string, train_seconds double,
    inference_timings array<double>, test_rows bigint, model_bytes bigint"""


def build_training_set(splits: PreparedSplits, scaled: bool) -> TrainingSet:
    """Return imputed, clipped training rows, plus validation rows for classes seen in training."""
    input_df = splits.preprocessor.model_input(splits.rows, scaled)
    return TrainingSet(
        input_df.filter(IS_TRAIN),
        splits.sizes["train"],
        splits.preprocessor.features,
        len(splits.classes),
        (
            input_df.filter(f"{IS_VAL} AND class_index IS NOT NULL")
            if splits.sizes["val"]
            else None
        ),
    )


@dataclass(frozen=True)
class Trial:
    bundle: ModelBundle
    splits: PreparedSplits
    train_seconds: float

    @classmethod
    def fit(cls, spec: ModelSpec, splits: PreparedSplits) -> Self:
        data = build_training_set(splits, spec.scaled)
        model, seconds = spec.learner.fit_timed(data)
        log.info(
            "Fitted %s on %d features in %.1f s", spec.key, len(data.features), seconds
        )
        return cls(
            ModelBundle(spec, model, splits.preprocessor, splits.classes),
            splits,
            seconds,
        )

    @classmethod
    def fit_all(cls, spec: ModelSpec, variants: Sequence[PreparedSplits]) -> list[Self]:
        """Fit one trial per variant. With shared data passes, each reports its own task time."""
        fits = spec.learner.fit_all(
            [build_training_set(splits, spec.scaled) for splits in variants]
        )
        log.info("Fitted %s on %d feature sets", spec.key, len(fits))
        return [
            cls(
                ModelBundle(spec, model, splits.preprocessor, splits.classes),
                splits,
                seconds,
            )
            for splits, (model, seconds) in zip(variants, fits, strict=True)
        ]

    @property
    def model_key(self) -> str:
        return self.bundle.spec.key

    def classify(self, condition: str = "true") -> DataFrame:
        """Return true labels, predicted labels and probabilities for rows matching the filter."""
        predictions = self.bundle.classify(
            self.splits.rows.filter(condition).drop("class_index")
        )
        return predictions.select(
            "row_id", "split", LABEL, "predicted_label", "probabilities"
        )

    def confusions(self, predictions: DataFrame) -> DataFrame:
        """Return confusion matrix counts per split, tagged with this trial's key columns."""
        labeled_df = predictions.withColumnRenamed(LABEL, "true_label")
        confusion_counts = metrics.count_confusion_pairs(labeled_df, ["split"])
        key_literals = (text(self.model_key), str(self.splits.engineered))
        return with_sql_columns(
            confusion_counts, dict(zip(TRIAL_KEYS, key_literals, strict=True))
        )

    def bundle_folder(self, models_dir: str) -> str:
        """Return the bundle directory, with a suffix if the trial uses only raw features."""
        return f"{models_dir}/{self.model_key}{'' if self.splits.engineered else '_raw_features'}"

    def save(self, models_dir: str) -> int:
        return self.bundle.save(
            self.splits.rows.sparkSession, self.bundle_folder(models_dir)
        )

    def scoring_timings(self, repeats: int) -> list[float]:
        """Time inference runs on the full preprocessed test split, in seconds, after a warm-up."""
        test_df = self.splits.rows.filter(IS_TEST).drop("split", LABEL, "class_index")
        parallelism = test_df.sparkSession.sparkContext.defaultParallelism
        if test_df.rdd.getNumPartitions() < parallelism:
            test_df = test_df.repartition(parallelism)
        input_df = materialize(
            self.bundle.preprocessor.model_input(test_df, self.bundle.spec.scaled)
        )

        def time_inference() -> float:
            start_time = perf_counter()
            predictions = self.bundle.model.predict(input_df).select("predicted_index")
            predictions.write.format("noop").mode("append").save()
            return perf_counter() - start_time

        with releasing_shuffles(test_df.sparkSession):
            return [time_inference() for _ in range(repeats + 1)][1:]


def measure_costs(
    trials: Sequence[Trial], models_dir: str, repeats: int = SCORING_REPEATS
) -> DataFrame:
    """Save and benchmark the trials sequentially to avoid resource contention."""
    rows = [
        (
            trial.model_key,
            trial.splits.engineered,
            trial.bundle.spec.name,
            trial.train_seconds,
        )
        + (
            trial.scoring_timings(repeats),
            trial.splits.sizes["test"],
            trial.save(models_dir),
        )
        for trial in trials
    ]
    return add_cost_metrics(
        local_frame(trials[0].splits.rows.sparkSession, rows, _COST_SCHEMA)
    )


def build_score_table(confusion_counts: DataFrame) -> DataFrame:
    """Compute one row of train and test scores per trial from confusion matrix counts."""
    scores = metrics.score(confusion_counts, (*TRIAL_KEYS, "split"))
    return metrics.pivot_train_test_scores(scores, TRIAL_KEYS)


def build_result_table(confusion_counts: DataFrame, costs: DataFrame) -> DataFrame:
    """Join each trial's scores with its cost metrics."""
    joined = build_score_table(confusion_counts).join(costs, list(TRIAL_KEYS))
    return joined.select(
        "model_key", "model", *SCORE_COLUMNS, *COST_COLUMNS, "engineered_features"
    )
