"""Impute, clip and standardise features using statistics fitted on training data only."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from seedsift.errors import NotFittedError
from seedsift.functions.numbers import finite_or_null, overflow_safe_aggregate
from seedsift.functions.sql import (
    array,
    force_codegen_split,
    double,
    to_aliased_columns,
    quoted,
    with_sql_columns,
)
from seedsift.operators.cleaning import nullify_non_finite
from seedsift.operators.quantiles import (
    at_filled_quantile,
    at_quantile,
    exact_quantiles,
    unpivot_measures,
)
from seedsift.operators.selection import quantiles_of_few_groups
from seedsift.runtime import local_frame
from seedsift.schema import PASSTHROUGH_COLUMNS, LABEL
from seedsift.sources import storage
from seedsift.sources.tables import require_columns

# Features are clipped to these quantiles of the imputed training values.
CLIP_QUANTILES = (0.005, 0.995)

STATE_FILE = "preprocessor.json"
_STATE_SCHEMA = """
    measure_order int, measure string, value_count bigint, fill_value double, lower_bound double,
    upper_bound double, mean double, scale double"""

type ClipQuantiles = tuple[float, float] | None


class FeatureState(NamedTuple):
    """Fitted statistics for one feature. Fields are None for steps that were not fitted."""

    measure: str
    value_count: int = 0
    fill_value: float | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None
    mean: float | None = None
    scale: float | None = None

    def expression(self, scaled: bool) -> str:
        expr = finite_or_null(quoted(self.measure))
        if self.fill_value is None:
            return double(None) if scaled else expr
        # Impute before clipping, because greatest and least would replace a null with the bound.
        expr = f"coalesce({expr}, {double(self.fill_value)})"
        if self.lower_bound is not None:
            expr = f"greatest({expr}, {double(self.lower_bound)})"
            expr = f"least({expr}, {double(self.upper_bound)})"
        if not scaled:
            return expr
        if self.scale is None:
            raise NotFittedError(f"No scaling was fitted for {self.measure}")
        return f"({expr} - {double(self.mean)}) / {double(self.scale)}"


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing state for all features, in column order.

    The state is a few numbers per feature, so ``transform`` inlines it into the plan as literals.
    This avoids a join and also works on streaming DataFrames.
    """

    states: tuple[FeatureState, ...] = ()

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(state.measure for state in self.states)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        clip: ClipQuantiles = CLIP_QUANTILES,
        scaling: bool = True,
    ) -> Self:
        """Fit exact medians, then clip bounds on imputed values, then scaling on clipped values."""
        unfitted = cls(tuple(map(FeatureState, features)))
        fitted = cls.fit_groups(train_df, features, (), clip).get((), unfitted)
        return fitted._with_scaling(train_df) if scaling else fitted

    @classmethod
    def fit_groups(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        keys: Sequence[str],
        clip: ClipQuantiles = CLIP_QUANTILES,
    ) -> dict[tuple, Self]:
        """Fit medians and clip bounds per group in shared passes, for low-cardinality ``keys``."""
        positions = {"fill_value": at_quantile(0.5)}
        if clip:
            positions["lower_bound"], positions["upper_bound"] = map(
                at_filled_quantile, clip
            )
        quantile_func = quantiles_of_few_groups if keys else exact_quantiles
        stats_df = quantile_func(
            nullify_non_finite(train_df, features), features, positions, keys
        )
        groups: dict[tuple, dict[str, FeatureState]] = {}
        for row in stats_df.drop("missing_count").collect():
            groups.setdefault(row[: len(keys)], {})[row.measure] = FeatureState(
                *row[len(keys) :]
            )
        return {
            key: cls(tuple(map(states.get, features))) for key, states in groups.items()
        }

    @classmethod
    def fit_approximately(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        clip: ClipQuantiles = CLIP_QUANTILES,
        rank_error: float = 0.0001,
    ) -> Self:
        """Like ``fit``, but with approximate quantiles, in three passes regardless of data size."""

        def build_quantile_expr(*quantiles: float) -> str:
            accuracy = round(1 / rank_error)
            return (
                f"approx_percentile(value, {array(map(double, quantiles))}, {accuracy})"
            )

        fitted = cls(tuple(map(FeatureState, features)))._learn(
            train_df,
            value_count="count(value)",
            fill_value=f"{build_quantile_expr(0.5)}[0]",
        )
        if clip:
            bounds = build_quantile_expr(*clip)
            fitted = fitted._learn(
                train_df, lower_bound=f"{bounds}[0]", upper_bound=f"{bounds}[1]"
            )
        return fitted._with_scaling(train_df)

    def _with_scaling(self, train_df: DataFrame) -> Self:
        is_constant = "min(value) = max(value)"
        mean = overflow_safe_aggregate("avg", "value")
        std = overflow_safe_aggregate("stddev_pop", "value")
        return self._learn(
            train_df,
            mean=f"IF({is_constant}, min(value), {mean})",
            scale=f"IF({is_constant} OR {std} = 0, 1D, {std})",
        )

    def _learn(self, train_df: DataFrame, **agg_exprs: str) -> Self:
        """Apply the steps fitted so far and return a copy with state fields from ``agg_exprs``."""
        unpivoted_df = unpivot_measures(
            self.transform(train_df.select(*map(quoted, self.features))), self.features
        )
        rows = (
            unpivoted_df.groupBy("measure")
            .agg(*to_aliased_columns(agg_exprs))
            .collect()
        )
        feature_stats = {row.measure: row.asDict() for row in rows}
        return type(self)(
            tuple(
                state._replace(**feature_stats.get(state.measure, {}))
                for state in self.states
            )
        )

    def restricted_to(self, features: Sequence[str]) -> Self:
        """Select a subset of features. Each is fitted independently, so this equals refitting."""
        return type(self)(
            tuple(state for state in self.states if state.measure in features)
        )

    def transform(self, df: DataFrame, scaled: bool = False) -> DataFrame:
        """Impute and clip the features, and standardise them if ``scaled``."""
        if not self.states:
            raise NotFittedError("The preprocessor has not been fitted")
        require_columns(df, self.features, ignoring=(*PASSTHROUGH_COLUMNS, LABEL))
        exprs = {
            state.measure: force_codegen_split(state.expression(scaled))
            for state in self.states
        }
        return with_sql_columns(df, exprs)

    def model_input(self, df: DataFrame, scaled: bool) -> DataFrame:
        """Like ``transform``, but zero out features with no training values so models ignore them."""
        zero_exprs = {
            state.measure: "0D" for state in self.states if not state.value_count
        }
        transformed_df = self.transform(df, scaled)
        return (
            with_sql_columns(transformed_df, zero_exprs)
            if zero_exprs
            else transformed_df
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = ((order, *state) for order, state in enumerate(self.states, start=1))
        return local_frame(spark, rows, _STATE_SCHEMA)

    def save(self, spark: SparkSession, folder: str) -> None:
        states = [state._asdict() for state in self.states]
        storage.write_json(spark, f"{folder}/{STATE_FILE}", states, indent=2)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        if not storage.exists(spark, f"{folder}/{STATE_FILE}"):
            raise NotFittedError(f"No fitted preprocessing state in {folder}")
        states = storage.read_json(spark, f"{folder}/{STATE_FILE}")
        return cls(tuple(FeatureState(**state) for state in states))


def fit_transform(
    train_df: DataFrame,
    features: Sequence[str],
    clip: ClipQuantiles = CLIP_QUANTILES,
    scaled: bool = False,
) -> DataFrame:
    """Fit on ``train_df`` and transform the same rows."""
    return Preprocessor.fit(train_df, features, clip, scaling=scaled).transform(
        train_df, scaled
    )
