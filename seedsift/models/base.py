"""Base classes and shared types for learners and models."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field
from time import perf_counter
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from seedsift.errors import DataError
from seedsift.functions.numbers import argmax
from seedsift.functions.sql import array, prevent_filter_pushdown, with_sql_columns


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with ``row_id``, ``class_index`` and features with no missing values.

    ``validation`` has the same schema. It is used only for loss curves, never for fitting.
    """

    rows: DataFrame
    row_count: int
    features: tuple[str, ...]
    class_count: int
    validation: DataFrame | None = None

    def __post_init__(self) -> None:
        if not self.row_count:
            raise DataError("There are no train rows to fit a model on")


class EpochLoss(NamedTuple):
    """The mean log loss of a model at the end of an epoch."""

    epoch: int
    train_loss: float
    val_loss: float | None


@dataclass(frozen=True)
class Model(ABC):
    """A fitted classifier. ``losses`` and ``gains`` are training diagnostics and are not saved."""

    features: tuple[str, ...]
    losses: Sequence[EpochLoss] = field(default=(), kw_only=True)
    gains: np.ndarray | None = field(default=None, kw_only=True)

    @abstractmethod
    def predict(self, df: DataFrame, key: str = "row_id") -> DataFrame:
        """Replace the feature columns with ``probabilities`` and ``predicted_index``.

        The ``key`` column must be unique.
        """

    @abstractmethod
    def save(self, folder: str) -> dict:
        """Write state that grows with the data to ``folder``; return the rest as a JSON dict."""

    @classmethod
    @abstractmethod
    def load(
        cls, spark: SparkSession, folder: str, features: tuple[str, ...], saved: dict
    ) -> Self:
        """Load a model from the output of ``save``."""

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's share of the total split gain, highest first; tree models only."""
        if self.gains is None:
            return []
        normalized_gains = (self.gains / (self.gains.sum() or 1.0)).tolist()
        return sorted(
            zip(self.features, normalized_gains, strict=True),
            key=lambda item: (-item[1], item[0]),
        )


class Fit(NamedTuple):
    """A fitted model and its training time."""

    model: Model
    seconds: float


class Learner(ABC):
    @abstractmethod
    def fit(self, data: TrainingSet) -> Model:
        """Fit a new model."""

    def fit_timed(self, data: TrainingSet) -> Fit:
        """Fit a new model and measure the wall-clock training time."""
        start_time = perf_counter()
        return Fit(self.fit(data), perf_counter() - start_time)

    def fit_all(self, training_sets: Sequence[TrainingSet]) -> list[Fit]:
        """Fit a new model on each training set. All sets must have the same classes."""
        return [self.fit_timed(data) for data in training_sets]


def votes_to_predictions(votes_df: DataFrame, class_count: int) -> DataFrame:
    """Replace ``votes`` (non-negative class weights) with probabilities and the predicted class."""
    total_expr = " + ".join(f"votes[{k}]" for k in range(class_count))
    totals_df = with_sql_columns(
        prevent_filter_pushdown(votes_df, "votes"), {"total": total_expr}
    )
    prediction_exprs = {
        "probabilities": array(f"votes[{k}] / total" for k in range(class_count)),
        "predicted_index": argmax("votes"),
    }
    return with_sql_columns(totals_df, prediction_exprs).drop("votes", "total")
