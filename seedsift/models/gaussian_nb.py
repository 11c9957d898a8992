"""Gaussian naive Bayes: one grouped aggregation to fit, one projection to score."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, compress
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from seedsift.errors import DataError, NotFittedError
from seedsift.functions.numbers import EPSILON
from seedsift.functions.sql import (
    array,
    double,
    to_aliased_columns,
    quoted,
    with_sql_columns,
)
from seedsift.models.base import Learner, Model, TrainingSet, votes_to_predictions
from seedsift.operators.points import group_indices_by_value
from seedsift.operators.quantiles import unpivot_measures
from seedsift.runtime import collect_at_most, local_frame, ship_package
from seedsift.schema import LABEL

# Reject models with more classes than this: the label column is probably not categorical.
MAX_CLASSES = 10_000

PARAMETER_SCHEMA = f"""
    {LABEL} string, measure string, class_rows bigint, prior double, value_count bigint,
    mean double, variance double, epsilon double"""
_MOMENTS = {
    "class_rows": "count(*)",
    "value_count": "count(value)",
    "mean": "coalesce(avg(value), 0D)",
    "variance": "coalesce(var_pop(value), 0D)",
}
_BATCHES_PER_CHUNK = 8


def class_moments(
    df: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute counts, mean and variance per feature and group. The last key must be the class.

    These are the model's sufficient statistics, and Spark can update them incrementally on a stream.
    """
    return (
        unpivot_measures(df, features, keys)
        .groupBy(*keys, "measure")
        .agg(*to_aliased_columns(_MOMENTS))
    )


def _variant_moments(data: TrainingSet, limits: Sequence[np.ndarray]) -> DataFrame:
    """Compute ``class_moments`` per ``variant`` from per-partition sums, without unpivoting.

    Values are centred on their fill value to limit precision loss in the sum of squares.
    """
    ship_package(data.rows.sparkSession)
    features = data.features
    class_count = data.class_count
    schema = """
        variant long, class_index long, measure string, fill double, n double, s double, q double"""
    names = [column.split()[0] for column in schema.split(",")]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = Counter()
        for table in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
            variants, labels, *columns = (column.to_numpy() for column in table.columns)
            x = np.array(columns).T.copy()
            for group, indices in group_indices_by_value(
                variants * class_count + labels
            ):
                (fill, low, high), values = limits[group // class_count], x.take(
                    indices, axis=0
                )
                values = np.where(np.isnan(values), fill, values).clip(low, high) - fill
                counts = np.full(len(features), len(values))
                sums[group] += np.array(
                    [counts, values.sum(axis=0), (values**2).sum(axis=0)]
                )
        for group, total in sums.items():
            keys = ([key] * len(features) for key in divmod(group, class_count))
            fill = limits[group // class_count][0]
            yield pa.record_batch([*keys, list(features), fill, *total], names=names)

    df = data.rows.select("variant", "class_index", *map(quoted, features))
    moments = {
        "class_rows": "sum(n)",
        "value_count": "sum(n)",
        "mean": "first(fill) + sum(s) / sum(n)",
        "variance": "greatest(sum(q) / sum(n) - pow(sum(s) / sum(n), 2), 0D)",
    }
    return (
        df.mapInArrow(aggregate_partition, schema)
        .groupBy(names[:3])
        .agg(*to_aliased_columns(moments))
    )


@dataclass(frozen=True)
class GaussianNBModel(Model):
    """``class_rows`` has shape (classes,); the other arrays have shape (classes, features)."""

    class_rows: np.ndarray
    value_counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    epsilon: float

    @property
    def offsets(self) -> np.ndarray:
        """The constant term of each class's joint log-likelihood."""
        if not self.class_rows.any():
            raise NotFittedError("The naive Bayes model has not been fitted on any row")
        with np.errstate(divide="ignore"):
            log_priors = np.log(self.class_rows / self.class_rows.sum())
        return log_priors - np.log(2 * np.pi * self.variances).sum(axis=1) / 2

    def predict(self, df: DataFrame, key: str = "row_id") -> DataFrame:
        return self.score(df).drop("log_likelihoods")

    def score(self, df: DataFrame) -> DataFrame:
        """Return predictions along with the per-class joint ``log_likelihoods``."""
        scores = [
            self._log_likelihood(k, offset) for k, offset in enumerate(self.offsets)
        ]
        # Referencing each score twice makes it a common subexpression, which Spark compiles into a
        # separate method. A single method for all classes is too large for the JVM to optimise.
        max_score = f"greatest({', '.join(scores)}, double('-inf'))"
        scored_df = with_sql_columns(
            df, {"log_likelihoods": array(scores), "best": max_score}
        )
        votes = array(
            f"IF(log_likelihoods[{k}] = best, 1D, exp(log_likelihoods[{k}] - best))"
            for k in range(len(scores))
        )
        return votes_to_predictions(
            with_sql_columns(scored_df, {"votes": votes}).drop("best", *self.features),
            len(scores),
        )

    def _log_likelihood(self, k: int, offset: float) -> str:
        terms = (
            f"pow({quoted(name)} - {double(mean)}, 2D) * {double(0.5 / variance)}"
            for name, mean, variance in zip(
                self.features, self.means[k], self.variances[k]
            )
        )
        return " - ".join([double(offset), *terms])

    def to_frame(self, spark: SparkSession, classes: Sequence[str]) -> DataFrame:
        """Return the model parameters, one row per (class, feature) pair with observed values."""
        priors = self.class_rows / max(self.class_rows.sum(), 1)
        rows = (
            (classes[k], self.features[j], int(self.class_rows[k]), priors[k])
            + (
                int(self.value_counts[k, j]),
                self.means[k, j],
                self.variances[k, j],
                self.epsilon,
            )
            for k, j in np.argwhere(self.value_counts)
        )
        return local_frame(spark, rows, PARAMETER_SCHEMA)

    def save(self, directory: str) -> dict:
        names = ("class_rows", "value_counts", "means", "variances")
        return {name: getattr(self, name).tolist() for name in names} | {
            "epsilon": self.epsilon
        }

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, features: tuple[str, ...], state: dict
    ) -> Self:
        arrays = {
            name: np.array(values)
            for name, values in state.items()
            if name != "epsilon"
        }
        return cls(features, **arrays, epsilon=state["epsilon"])


@dataclass(frozen=True)
class GaussianNB(Learner):
    """Learner that adds ``smoothing`` times the largest feature variance to every variance."""

    smoothing: float = 1e-9

    def fit(self, data: TrainingSet) -> GaussianNBModel:
        rows = class_moments(data.rows, data.features, ["class_index"]).collect()
        indexed_rows = ((row.class_index, row) for row in rows)
        return self._from_moments(indexed_rows, data.class_count, data.features)

    def fit_groups(
        self, data: TrainingSet, limits: Sequence[np.ndarray]
    ) -> dict[int, GaussianNBModel]:
        """Fit one model per ``variant`` of the training set in a single pass.

        Rows may have missing values. ``limits`` holds each variant's fill values and its lower and
        upper clipping bounds.
        """
        moments_by_variant = defaultdict(list)
        for row in _variant_moments(data, limits).collect():
            moments_by_variant[row.variant].append((row.class_index, row))
        return {
            variant: self._from_moments(moments, data.class_count, data.features)
            for variant, moments in moments_by_variant.items()
        }

    def fit_moments(
        self, moments_df: DataFrame, features: Sequence[str]
    ) -> tuple[tuple[str, ...], GaussianNBModel]:
        """Fit from ``class_moments`` grouped by label; return the sorted labels and the model."""
        rows = collect_at_most(
            moments_df, MAX_CLASSES * len(features), "pairs of class and feature"
        )
        label_to_index = {
            label: k for k, label in enumerate(sorted({row[LABEL] for row in rows}))
        }
        indexed_rows = ((label_to_index[row[LABEL]], row) for row in rows)
        return tuple(label_to_index), self._from_moments(
            indexed_rows, len(label_to_index), features
        )

    def _from_moments(
        self,
        moments: Iterable[tuple[int, Row]],
        class_count: int,
        features: Sequence[str],
    ) -> GaussianNBModel:
        stats = np.zeros((len(_MOMENTS), class_count, len(features)))
        for k, row in moments:
            stats[:, k, features.index(row.measure)] = row[-len(_MOMENTS) :]
        observed = stats[1].any(axis=0)
        counts, means, variances = stats[1:, :, observed]
        # Total variance is the within-class variance plus the between-class variance.
        weights = counts / counts.sum(axis=0)
        with np.errstate(over="ignore", invalid="ignore"):
            between_class = (means - (weights * means).sum(axis=0)) ** 2
            total_variance = (weights * (variances + between_class)).sum(axis=0)
        observed_features = tuple(
            name
            for name, is_observed in zip(features, observed, strict=True)
            if is_observed
        )
        if overflowed_features := list(
            compress(observed_features, ~np.isfinite(total_variance))
        ):
            raise DataError(
                f"The train variance of {', '.join(overflowed_features)} is too large for a double"
            )
        epsilon = max(self.smoothing * float(total_variance.max(initial=0.0)), EPSILON)
        return GaussianNBModel(
            observed_features,
            stats[0, :, 0],
            counts,
            means,
            variances + epsilon,
            epsilon,
        )
