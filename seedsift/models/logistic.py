"""Linear baseline: one-vs-rest logistic regression with L2 regularisation.

Each epoch computes the gradients and Hessians of all classes, plus the train and validation loss,
in a single pass and then takes a Newton step. Unlike stochastic gradient descent, this does not
depend on row order or partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from seedsift.functions.sql import (
    array,
    force_codegen_split,
    double,
    quoted,
    with_sql_columns,
)
from seedsift.models.base import Fit, Learner, Model, TrainingSet, votes_to_predictions
from seedsift.models.passes import Block, TrainingBlockCache, epoch_loss, loss_sums

# Lower margins would underflow to zero probabilities, which cannot be normalised.
_MIN_MARGIN = -700.0


class _OptimizerState(NamedTuple):
    """Candidate coefficients, plus each class's best coefficients and objective so far.

    ``known`` caches the sums of classes whose coefficients are unchanged since the last evaluation.
    """

    coefficients: np.ndarray
    accepted: np.ndarray
    lowest: np.ndarray
    known: dict[int, np.ndarray]


class _EpochResult(NamedTuple):
    """The coefficients evaluated in one pass, their metrics and the next optimiser state."""

    coefficients: np.ndarray
    objectives: np.ndarray
    loss: np.ndarray
    onward: _OptimizerState
    converged: bool


@dataclass(frozen=True)
class LogisticModel(Model):
    """Per-class coefficients (feature weights, then the intercept) and their objective values."""

    coefficients: np.ndarray
    objectives: np.ndarray

    def predict(self, df: DataFrame, key: str = "row_id") -> DataFrame:
        def build_probability_expr(coefficients: np.ndarray) -> str:
            terms = (
                f"{quoted(x)} * {double(w)}"
                for x, w in zip(self.features, coefficients)
            )
            margin = " + ".join([double(coefficients[-1]), *terms])
            return force_codegen_split(
                f"1 / (1 + exp(-greatest({margin}, {double(_MIN_MARGIN)})))"
            )

        votes_df = with_sql_columns(
            df, {"votes": array(map(build_probability_expr, self.coefficients))}
        )
        return votes_to_predictions(
            votes_df.drop(*self.features), len(self.coefficients)
        )

    def save(self, directory: str) -> dict:
        return {
            "coefficients": self.coefficients.tolist(),
            "objectives": self.objectives.tolist(),
        }

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, features: tuple[str, ...], state: dict
    ) -> Self:
        return cls(
            features, np.array(state["coefficients"]), np.array(state["objectives"])
        )


@dataclass(frozen=True)
class LogisticRegression(Learner):
    """One-vs-rest logistic regression fitted with Newton's method.

    A class has converged once a step would improve its objective by less than ``tolerance``.
    Every epoch scans all rows; ``stop_early`` ends the fit once all classes have converged.
    """

    epochs: int = 100
    l2: float = 0.0001
    tolerance: float = 1e-11
    stop_early: bool = False

    def fit(self, data: TrainingSet) -> LogisticModel:
        return self.fit_all([data])[0].model

    def fit_all(self, datasets: Sequence[TrainingSet]) -> list[Fit]:
        """Fit all datasets in shared passes, reporting the task time spent on each dataset."""
        initial_coefficients = (
            np.zeros((data.class_count, len(data.features) + 1)) for data in datasets
        )
        states = {
            i: _OptimizerState(x, x, np.full(len(x), np.inf), {})
            for i, x in enumerate(initial_coefficients)
        }
        histories: list[list[_EpochResult]] = [[] for _ in datasets]
        with TrainingBlockCache(datasets) as cache:
            while states:
                for dataset_id, (sums,) in cache.sum(states, _measure).items():
                    epoch = self._step(states.pop(dataset_id), sums)
                    histories[dataset_id].append(epoch)
                    # The first pass evaluates the initial coefficients and is not an epoch.
                    is_last = len(histories[dataset_id]) > self.epochs
                    if not (is_last or self.stop_early and epoch.converged):
                        states[dataset_id] = epoch.onward
        models = (
            _build_model(data.features, history)
            for data, history in zip(datasets, histories, strict=True)
        )
        return [Fit(model, cache.seconds[i]) for i, model in enumerate(models)]

    def _step(self, search: _OptimizerState, sums: np.ndarray) -> _EpochResult:
        coefficients, best_coefficients, best_objectives, cached_sums = search
        penalty = np.append(np.full(coefficients.shape[1] - 1, self.l2), 0.0)
        loss, (class_count, width) = sums[:4].reshape(2, 2), coefficients.shape
        sums = [
            cached_sums.get(k, class_sums)
            for k, class_sums in enumerate(sums[4:].reshape(class_count, -1))
        ]
        means = np.array(sums) / loss[1, 0]
        objectives = means[:, 0]
        gradients = means[:, 1 : 1 + width]
        hessians = means[:, 1 + width :].reshape(class_count, width, width)
        objectives += coefficients**2 @ penalty / 2
        gradients += coefficients * penalty
        steps = np.matvec(
            np.linalg.pinv(hessians + np.diag(penalty), hermitian=True), gradients
        )
        steps[np.vecdot(gradients, steps) / 2 < self.tolerance] = 0

        # If a class's last step overshot, backtrack by halving it instead of taking a new step.
        improved = objectives <= best_objectives + self.tolerance
        candidates = np.where(
            improved[:, None],
            coefficients - steps,
            (coefficients + best_coefficients) / 2,
        )
        next_state = _OptimizerState(
            candidates,
            np.where(improved[:, None], coefficients, best_coefficients),
            np.where(improved, objectives, best_objectives),
            {
                k: sums[k]
                for k in range(class_count)
                if np.array_equal(candidates[k], coefficients[k])
            },
        )
        return _EpochResult(
            coefficients,
            objectives,
            loss,
            next_state,
            improved.all() and not steps.any(),
        )


def _build_model(
    features: tuple[str, ...], history: list[_EpochResult]
) -> LogisticModel:
    losses = [epoch_loss(i, epoch.loss) for i, epoch in enumerate(history)][1:]
    return LogisticModel(
        features, history[-1].coefficients, history[-1].objectives, losses=losses
    )


def _measure(search: _OptimizerState, block: Block) -> np.ndarray:
    """Return the multiclass loss sums, followed by each class's train loss, gradient and Hessian.

    Classes with cached sums are skipped and left as zeros.
    """
    (class_count, width), train = search.coefficients.shape, slice(block.train_count)
    margins = search.coefficients[:, :-1] @ block.x + search.coefficients[:, -1:]
    probs = 1 / (1 + np.exp(-np.maximum(margins, _MIN_MARGIN)))
    sums = np.zeros((class_count, 1 + width + width**2))
    if active_classes := [k for k in range(class_count) if k not in search.known]:
        x = np.vstack([block.x[:, train], np.ones(block.train_count)])
        for k in active_classes:
            margin = margins[k, train]
            prob = probs[k, train]
            is_positive = block.labels[train] == k
            objective = np.logaddexp(0, np.where(is_positive, -margin, margin)).sum()
            hessian = (x * (prob * (1 - prob))) @ x.T
            sums[k] = np.concatenate(
                [[objective], x @ (prob - is_positive), hessian.ravel()]
            )
    return np.append(loss_sums(block, probs / probs.sum(axis=0)), sums)[None]
