"""Score document quality by co-training a content classifier and a metadata classifier.

Both are first trained on the labelled documents. In each round, each classifier scores all
unlabelled documents, and its most confident predictions become pseudo-labels for the other. Both
are calibrated on held-out labels, and their log odds are combined assuming conditional independence.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedsift.llm import quality_views as views
from seedsift.llm.corpus import sample_labels
from seedsift.llm.logistic import fit_logistic
from seedsift.llm.quality_views import CONTENT, METADATA, VIEWS
from seedsift.runtime import local_frame, materialize, materialize_as_parquet, union_all

THRESHOLD = 0.5
# One in this many labelled texts is held out for calibration.
_CALIBRATION_FOLDS = 4
_RIDGES = {CONTENT: 0.01, METADATA: 1.0}


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training parameters, which together bound the number of rows collected to the driver.

    Up to ``max_labelled`` labelled documents are used. Each of the ``exchanges`` rounds adds up to
    ``pseudo_labels`` rows per view, matching the class distribution of the labels. The other view
    must predict these rows with at least the given ``confidence``.
    """

    max_labelled: int = 20_000
    exchanges: int = 3
    pseudo_labels: int = 2_000
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """Per-view calibrated weights and pseudo-label counts, and the prior log odds of good quality."""

    weights: Mapping[str, np.ndarray]
    prior: float
    pseudo_labelled: Mapping[str, int]

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        labels: DataFrame,
        config: CoTrainingConfig = CoTrainingConfig(),
    ) -> Self:
        """Co-train on materialized ``extract_features`` output and the ``quality`` of ``labels``.

        Duplicate texts count once and are positive if any copy is labelled good. Without labels,
        every score is 0.5; with labels of only one class, every score is biased towards that class.
        """
        sampled_labels = sample_labels(labels, "quality", config.max_labelled)
        with_labels = features.join(F.broadcast(sampled_labels), "doc_id", "left")
        distinct_texts = with_labels.groupBy("text_hash").agg(
            F.max(F.struct("label", *VIEWS)).alias("text")
        )
        distinct_texts = materialize(distinct_texts.select("text_hash", "text.*"))
        labelled = distinct_texts.dropna(subset="label").orderBy("text_hash")
        labelled = labelled.limit(config.max_labelled).toArrow()
        holdout_mask = labelled["text_hash"].to_numpy() % _CALIBRATION_FOLDS == 0
        calibration_set = labelled.filter(holdout_mask)
        seed_set = labelled.filter(~holdout_mask)
        positive_rate = (labelled["label"].to_numpy().sum() + 1) / (len(labelled) + 2)
        prior = math.log(positive_rate / (1 - positive_rate))

        train_sets = dict.fromkeys(VIEWS, seed_set)
        weights = {
            view: _fit_view(view, seed_set, calibration_set, prior) for view in VIEWS
        }
        for _ in range(config.exchanges):
            used_hashes = pa.concat_tables([calibration_set, *train_sets.values()])[
                "text_hash"
            ].unique()
            used_hashes = local_frame(
                with_labels.sparkSession,
                zip(used_hashes.to_pylist()),
                "text_hash bigint",
            )
            unlabelled = distinct_texts.join(
                F.broadcast(used_hashes), "text_hash", "left_anti"
            )
            pseudo_labelled = _select_pseudo_labels(
                unlabelled, weights, positive_rate, config
            )
            if not len(pseudo_labelled):
                break
            for view in VIEWS:
                new_examples = pseudo_labelled.filter(
                    pc.field("teacher") != view
                ).drop_columns("teacher")
                train_sets[view] = pa.concat_tables(
                    [train_sets[view], new_examples], promote_options="default"
                )
                weights[view] = _fit_view(
                    view, train_sets[view], calibration_set, prior
                )
        return cls(
            weights,
            prior,
            {view: len(train_sets[view]) - len(seed_set) for view in VIEWS},
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Return ``doc_id``, the combined ``score``, ``content_score`` and ``metadata_score``."""
        content_logit, metadata_logit = (
            views.linear_score(view, self.weights[view]) for view in VIEWS
        )
        logits = features.select(
            "doc_id", content_logit.alias(CONTENT), metadata_logit.alias(METADATA)
        )
        return logits.select(
            "doc_id",
            _chance(F.col(CONTENT) + F.col(METADATA) - self.prior).alias("score"),
            *(_chance(F.col(view)).alias(f"{view}_score") for view in VIEWS),
        )


def extract_features(
    documents: DataFrame, metadata_cols: Sequence[str] = ("source", "lang")
) -> DataFrame:
    """Materialize ``doc_id``, ``text_hash`` and both feature views in one pass over the full texts.

    Every row is included, regardless of its id. Null text is treated as empty, and a null in any of
    ``metadata_cols`` is a separate category. Other columns are not read.
    """
    features = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        views.content_view(documents).alias(CONTENT),
        views.metadata_view(metadata_cols).alias(METADATA),
    )
    return materialize_as_parquet(features, "quality-views")


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _fit_view(
    view: str, train_set: pa.Table, calibration_set: pa.Table, prior: float
) -> np.ndarray:
    """Fit one view's classifier and calibrate its log odds with Platt scaling (Platt, 1999)."""
    weights = np.append(np.zeros(views.VIEW_DIMENSIONS[view]), prior)
    features = views.to_feature_matrix(view, train_set[view])
    weights = fit_logistic(
        features, train_set["label"].to_numpy(), _RIDGES[view], weights
    )

    is_positive = calibration_set["label"].to_numpy() == 1
    smoothed_labels = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    platt_features = np.column_stack(
        [
            views.to_feature_matrix(view, calibration_set[view]) @ weights,
            np.ones(len(is_positive)),
        ]
    )
    slope, intercept = fit_logistic(
        platt_features, smoothed_labels, ridge=0.1, prior=np.array([1.0, 0.0])
    )
    return np.append(slope * weights[:-1], slope * weights[-1] + intercept)


def _select_pseudo_labels(
    unlabelled: DataFrame,
    weights: Mapping[str, np.ndarray],
    positive_rate: float,
    config: CoTrainingConfig,
) -> pa.Table:
    """Collect the most confident predictions for each ``teacher`` view and ``label``."""
    min_log_odds = math.log(config.confidence / (1 - config.confidence))
    selections = []
    for view in VIEWS:
        scored = unlabelled.withColumn(
            "log_odds", views.linear_score(view, weights[view])
        )
        for label, sign, class_rate in (
            (1, 1, positive_rate),
            (0, -1, 1 - positive_rate),
        ):
            ranked = scored.filter(sign * F.col("log_odds") >= min_log_odds)
            ranked = ranked.orderBy(-sign * F.col("log_odds"), "text_hash", METADATA)
            top_rows = ranked.limit(math.ceil(class_rate * config.pseudo_labels)).drop(
                "log_odds"
            )
            selections.append(
                top_rows.withColumns({"label": F.lit(label), "teacher": F.lit(view)})
            )
    return union_all(selections).toArrow()
