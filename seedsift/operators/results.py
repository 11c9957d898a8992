"""Build rankings, curves and completeness checks from the result logs of many runs.

The logs contain duplicates, refits and late-arriving records. Every report first deduplicates to
the latest record per key, using partial aggregation before the shuffle. Window functions then
process only a few rows per run, regardless of how often the run was written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedsift.errors import DataError
from seedsift.functions.numbers import finite_or_null, percent_text, sorted_median
from seedsift.functions.sql import (
    lookup,
    to_aliased_columns,
    is_in,
    string_array,
    with_sql_columns,
)
from seedsift.operators.cleaning import nullify_non_finite
from seedsift.operators.noise import NOISE_GRID, settings_array
from seedsift.sources.result_files import REQUIRED_FILES

MODEL_KEYS = ("run_id", "model_key")
RESULT_KEYS = (*MODEL_KEYS, "engineered_features")
MEBIBYTE = 2**20

NOISE_TITLES = {
    "gaussian": "Gaussian noise",
    "impulse": "Impulse noise",
    "missing": "Missing values",
    "label": "Label noise",
}
_COST_COLUMNS = ("train_seconds", "inference_timings", "test_rows", "model_bytes")
_IS_BASELINE = "noise_type = 'clean' AND strength = 0"


def get_latest_records(
    log_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return ``value_cols`` from the latest record per key, by write time and then record ID.

    NaN and infinity are replaced with null.
    """
    latest_expr = f"max_by(struct({', '.join(value_cols)}), struct(written_at, record_id)) AS latest"
    latest_df = (
        log_df.groupBy(*keys).agg(F.expr(latest_expr)).selectExpr(*keys, "latest.*")
    )
    double_cols = [
        name
        for name, dtype in latest_df.dtypes
        if dtype == "double" and name in value_cols
    ]
    return nullify_non_finite(latest_df, double_cols)


def get_comparison_records(results: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return the latest records for the model comparison, which uses the derived features."""
    return get_latest_records(
        results.filter("engineered_features"), MODEL_KEYS, value_cols
    )


def _rank_in_run(order_by: str) -> str:
    return f"row_number() OVER (PARTITION BY run_id ORDER BY {order_by} NULLS LAST, model_key)"


def _with_model_names(frame: DataFrame, specs: DataFrame) -> DataFrame:
    return frame.join(specs.select("model_key", "model_name"), "model_key", "left")


def rank_accuracy(results: DataFrame, specs: DataFrame) -> DataFrame:
    """Rank each run's models by test accuracy and by train-test accuracy gap."""
    score_cols = ("train_accuracy", "test_accuracy", "train_macro_f1", "test_macro_f1")
    return _with_model_names(
        get_comparison_records(results, score_cols), specs
    ).selectExpr(
        *MODEL_KEYS,
        "model_name",
        "test_accuracy",
        "test_macro_f1",
        "train_accuracy - test_accuracy AS accuracy_gap",
        "train_macro_f1 - test_macro_f1 AS macro_f1_gap",
        f"{_rank_in_run('test_accuracy DESC')} AS accuracy_rank",
        f"{_rank_in_run('train_accuracy - test_accuracy DESC')} AS gap_rank",
    )


def add_cost_metrics(records: DataFrame) -> DataFrame:
    """Add median inference time, per-row latency and size in MiB from raw timings and byte counts."""
    timings_expr = (
        f"sort_array(filter(inference_timings, t -> {finite_or_null('t')} IS NOT NULL))"
    )
    timings_df = with_sql_columns(records, {"inference_timings": timings_expr})
    timings_df = with_sql_columns(
        timings_df, {"inference_seconds": sorted_median("inference_timings")}
    )
    cost_exprs = {
        "inference_ms_per_sample": "IF(test_rows > 0, inference_seconds * 1000 / test_rows, NULL)",
        "model_size_mb": f"model_bytes / {MEBIBYTE}",
    }
    return with_sql_columns(timings_df, cost_exprs)


def rank_efficiency(results: DataFrame) -> DataFrame:
    """Rank each run's models by training time, inference latency and size, lowest first."""
    return add_cost_metrics(get_comparison_records(results, _COST_COLUMNS)).selectExpr(
        *MODEL_KEYS,
        "train_seconds",
        "inference_seconds",
        "inference_ms_per_sample",
        "model_size_mb",
        f"{_rank_in_run('train_seconds')} AS train_rank",
        f"{_rank_in_run('inference_ms_per_sample')} AS latency_rank",
        f"{_rank_in_run('model_size_mb')} AS size_rank",
    )


def summarize_models(results: DataFrame, specs: DataFrame) -> DataFrame:
    """Return one row per run and model with cost metrics and scores formatted as percentages."""
    comparison_df = get_comparison_records(
        results, ("test_accuracy", "test_macro_f1", *_COST_COLUMNS)
    )
    return _with_model_names(add_cost_metrics(comparison_df), specs).selectExpr(
        "run_id",
        f"{_rank_in_run('test_accuracy DESC')} AS accuracy_rank",
        "model_key",
        "model_name",
        f"{percent_text('test_accuracy')} AS accuracy_text",
        f"{percent_text('test_macro_f1')} AS macro_f1_text",
        "train_seconds",
        "inference_ms_per_sample",
        "model_size_mb",
    )


def select_best_models(comparison_df: DataFrame) -> DataFrame:
    """Return each run's record with the highest test accuracy, plus the number of candidates.

    Candidates are records with a non-null test accuracy. A run with none still gets a row, with
    nulls and a ``candidate_count`` of 0.
    """
    record_fields = ", ".join(
        name for name in comparison_df.columns if name != "run_id"
    )
    sort_key = "IF(test_accuracy IS NULL, NULL, struct(-test_accuracy, model_key))"
    agg_exprs = {
        "best": f"min_by(struct({record_fields}), {sort_key})",
        "candidate_count": "count(test_accuracy)",
    }
    best_df = comparison_df.groupBy("run_id").agg(*to_aliased_columns(agg_exprs))
    return best_df.selectExpr("run_id", "best.*", "candidate_count")


def build_run_overview(
    runs: DataFrame, results: DataFrame, specs: DataFrame, quality: DataFrame
) -> DataFrame:
    """Return one row per run with its best model and the data quality of its train split."""
    comparison_df = get_comparison_records(
        results, ("test_accuracy", "test_macro_f1", "train_seconds")
    )
    best_df = _with_model_names(select_best_models(comparison_df), specs).selectExpr(
        *MODEL_KEYS,
        "model_name",
        "test_accuracy",
        f"{percent_text('test_accuracy')} AS accuracy_text",
        "test_macro_f1",
        "train_seconds",
    )
    return (
        runs.select("run_id")
        .join(best_df, "run_id", "left")
        .join(quality, "run_id", "left")
    )


def ablation_lift(results: DataFrame) -> DataFrame:
    """Compare test accuracy with and without the derived features, and rank the lift per run."""
    return (
        get_latest_records(results, RESULT_KEYS, ["test_accuracy"])
        .repartition("run_id")
        .groupBy(*MODEL_KEYS)
        .pivot("engineered_features", [False, True])
        .max("test_accuracy")
        .toDF(*MODEL_KEYS, "raw_accuracy", "engineered_accuracy")
        .selectExpr("*", "engineered_accuracy - raw_accuracy AS lift")
        .selectExpr("*", f"{_rank_in_run('lift DESC')} AS lift_rank")
    )


def ablation_bars(results: DataFrame, specs: DataFrame) -> DataFrame:
    """Return bar chart data with display names, one row per run, model and feature set."""
    latest_df = get_latest_records(
        results, RESULT_KEYS, ("test_accuracy", "test_macro_f1")
    )
    return _with_model_names(latest_df, specs).selectExpr(
        *MODEL_KEYS,
        "model_name",
        "engineered_features",
        "IF(engineered_features, 'With derived features', 'Measures only') AS feature_set",
        "test_accuracy",
        "test_macro_f1",
    )


def robustness_drops(robustness: DataFrame) -> DataFrame:
    """Compute each noisy result's score drop from the clean baseline of its run and model."""
    keys = (*MODEL_KEYS, "noise_type", "strength")

    def score_drop_expr(metric: str) -> str:
        baseline = f"max(IF({_IS_BASELINE}, {metric}, NULL)) OVER (PARTITION BY run_id, model_key)"
        return f"{baseline} - {metric}"

    return (
        get_latest_records(robustness, keys, ("test_accuracy", "test_macro_f1"))
        .selectExpr(
            *keys,
            """row_number() OVER (PARTITION BY run_id, model_key, noise_type ORDER BY strength)
               AS strength_step""",
            "test_accuracy",
            "test_macro_f1",
            f"{score_drop_expr('test_accuracy')} AS accuracy_drop",
            f"{score_drop_expr('test_macro_f1')} AS macro_f1_drop",
        )
        .filter("noise_type <> 'clean'")
    )


def rank_robustness(score_drops: DataFrame) -> DataFrame:
    """Rank each run's models by mean accuracy drop, rounded so that equal means tie."""
    agg_exprs = {
        "setting_count": "count(*)",
        "mean_accuracy_drop": "round(avg(accuracy_drop), 10)",
    }
    return (
        score_drops.filter("accuracy_drop IS NOT NULL")
        .groupBy(*MODEL_KEYS)
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr("*", f"{_rank_in_run('mean_accuracy_drop')} AS robustness_rank")
        .selectExpr("*", "robustness_rank = 1 AS most_robust")
    )


def robustness_curves(score_drops: DataFrame, specs: DataFrame) -> DataFrame:
    """Collect score drops by ascending strength per run, noise type and model, with display names."""
    points_expr = "sort_array(collect_list(struct(strength, accuracy_drop, macro_f1_drop))) AS points"
    curves_df = score_drops.groupBy(*MODEL_KEYS, "noise_type").agg(F.expr(points_expr))
    return _with_model_names(curves_df, specs).selectExpr(
        "run_id",
        "noise_type",
        f"coalesce({lookup('noise_type', NOISE_TITLES)}, noise_type) AS noise_title",
        "model_key",
        "model_name",
        "points.strength AS strengths",
        "points.accuracy_drop AS accuracy_drops",
        "points.macro_f1_drop AS macro_f1_drops",
    )


def _get_latest_losses(losses: DataFrame) -> DataFrame:
    return get_latest_records(
        losses, (*MODEL_KEYS, "epoch"), ("train_loss", "val_loss")
    )


def loss_curves(losses: DataFrame) -> DataFrame:
    """Collect each model's recorded epochs and losses into arrays ordered by epoch."""
    points_expr = (
        "sort_array(collect_list(struct(epoch, train_loss, val_loss))) AS points"
    )
    return (
        _get_latest_losses(losses)
        .groupBy(*MODEL_KEYS)
        .agg(F.expr(points_expr))
        .selectExpr(
            *MODEL_KEYS,
            "size(points) AS epoch_count",
            "points.epoch AS epochs",
            "points.train_loss AS train_losses",
            "points.val_loss AS val_losses",
        )
    )


def find_best_epochs(losses: DataFrame) -> DataFrame:
    """Find each model's epoch of lowest validation loss, and the increase by the final epoch."""
    agg_exprs = {
        "best": "min(struct(val_loss, epoch, train_loss))",
        "final": "max(struct(epoch, val_loss))",
    }
    return (
        _get_latest_losses(losses)
        .filter("val_loss IS NOT NULL")
        .groupBy(*MODEL_KEYS)
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr(
            *MODEL_KEYS,
            "best.epoch AS best_epoch",
            "best.val_loss AS best_val_loss",
            "best.train_loss AS train_loss_at_best",
            "final.epoch AS last_epoch",
            "final.val_loss AS last_val_loss",
            "final.val_loss - best.val_loss AS val_loss_rise",
        )
    )


def check_required_files(runs: DataFrame, files: DataFrame) -> DataFrame:
    """List the files required by the report that are missing from each run."""
    present_df = (
        files.filter(is_in("file_name", REQUIRED_FILES))
        .groupBy("run_id")
        .agg(F.expr("collect_set(file_name) AS present"))
    )
    missing_expr = (
        f"array_except({string_array(REQUIRED_FILES)}, coalesce(present, array()))"
    )
    return with_sql_columns(
        runs.join(present_df, "run_id", "left"), {"missing_files": missing_expr}
    ).selectExpr(
        "run_id",
        f"{len(REQUIRED_FILES)} - size(missing_files) AS present_count",
        "missing_files",
        "size(missing_files) = 0 AS ready",
    )


def fail_on_missing_files(file_checks: DataFrame) -> None:
    """Raise ``DataError`` for the first run that fails ``check_required_files`` (strict mode)."""
    incomplete_run = file_checks.filter("NOT ready").orderBy("run_id").first()
    if incomplete_run:
        raise DataError(
            f"Run {incomplete_run.run_id} lacks {', '.join(incomplete_run.missing_files)}"
        )


def count_missing_grid_results(
    runs: DataFrame, specs: DataFrame, results: DataFrame, robustness: DataFrame
) -> DataFrame:
    """Count the comparison, ablation and noise grid cells that have no record, per run."""
    models_df = specs.select("model_key")
    model_count = models_df.count()

    def count_grid_cells(
        log_df: DataFrame, grid_keys: Sequence[str], count_exprs: dict[str, str]
    ) -> DataFrame:
        cells_df = (
            log_df.select(*MODEL_KEYS, *grid_keys)
            .distinct()
            .join(models_df, "model_key", "left_semi")
        )
        return cells_df.groupBy("run_id").agg(*to_aliased_columns(count_exprs))

    result_counts_df = count_grid_cells(
        results,
        ["engineered_features"],
        {"models": "count_if(engineered_features)", "ablation_cells": "count(*)"},
    )
    is_on_grid = (
        f"array_contains({settings_array(NOISE_GRID)}, struct(noise_type, strength))"
    )
    noise_counts_df = count_grid_cells(
        robustness,
        ["noise_type", "strength"],
        {
            "noise_cells": f"count_if({is_on_grid})",
            "baselines": f"count_if({_IS_BASELINE})",
        },
    )
    expected_per_model = {
        "models": 1,
        "ablation_cells": 2,
        "noise_cells": len(NOISE_GRID),
        "baselines": 1,
    }
    missing_exprs = {
        f"missing_{name}": f"{expected_count * model_count} - coalesce({name}, 0)"
        for name, expected_count in expected_per_model.items()
    }
    return (
        runs.join(result_counts_df, "run_id", "left")
        .join(noise_counts_df, "run_id", "left")
        .select("run_id", *to_aliased_columns(missing_exprs))
        .selectExpr("*", f"{' + '.join(missing_exprs)} = 0 AS complete")
    )
