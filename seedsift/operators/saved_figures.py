"""Convert the metrics in saved result files to chart points, and reconcile them with each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedsift.functions.numbers import finite_or_null
from seedsift.functions.sql import array, double, to_aliased_columns, struct, text
from seedsift.operators import metrics
from seedsift.sources.result_files import (
    ABLATION_FILE,
    COMPARISON_FILE,
    LOSS_FILE,
    ROBUSTNESS_FILE,
)
from seedsift.sources.result_tables import parse_number

# Allow for rounding: saved scores have six decimals, and a gap is the difference of two scores.
TOLERANCE = 0.0000025

_MODEL_KEYS = ["run_id", "model_key"]
_RECORD_KEYS = [*_MODEL_KEYS, "engineered_features"]


def _select_chart_points(
    df: DataFrame,
    series="metric",
    category="NULL",
    position="NULL",
    value="metric_value",
) -> DataFrame:
    columns = {
        "series": series,
        "category": f"string({category})",
        "point_position": f"double({position})",
        "point_value": f"double({value})",
    }
    return df.select(*_MODEL_KEYS, *to_aliased_columns(columns))


def build_chart_points(
    saved_metrics: DataFrame, confusions: DataFrame, importances: DataFrame
) -> dict[str, DataFrame]:
    """Return a DataFrame per chart with one row per data point, using the values exactly as saved."""

    def filter_metrics(file_name: str, *metric_names: str) -> DataFrame:
        return saved_metrics.filter(
            (F.col("file_name") == file_name) & F.col("metric").isin(*metric_names)
        )

    def build_ranked_points(direction: str, *metric_names: str) -> DataFrame:
        order_by = f"metric_value {direction} NULLS LAST, model_key"
        rank_expr = f"row_number() OVER (PARTITION BY run_id, file_name, metric ORDER BY {order_by})"
        return _select_chart_points(
            filter_metrics(COMPARISON_FILE, *metric_names), position=rank_expr
        )

    feature_set = "IF(engineered_features, 'engineered', 'raw')"
    accuracy_drops_df = filter_metrics(ROBUSTNESS_FILE, "accuracy_drop")
    return {
        "accuracy": build_ranked_points("DESC", "test_accuracy"),
        "overfitting": build_ranked_points("DESC", "accuracy_gap"),
        "efficiency": build_ranked_points(
            "ASC", "train_seconds", "inference_ms_per_sample", "model_size_mb"
        ),
        "loss": _select_chart_points(
            filter_metrics(LOSS_FILE, "train_loss", "val_loss"), position="epoch"
        ),
        "robustness": _select_chart_points(
            accuracy_drops_df, "noise_type", position="strength"
        ),
        "ablation": _select_chart_points(
            filter_metrics(ABLATION_FILE, "test_accuracy"), feature_set
        ),
        "confusion": _select_chart_points(
            confusions, "true_label", "predicted_label", value="cell_count"
        ),
        "importance": _select_chart_points(
            importances, "'importance'", "feature", "importance_rank", "importance"
        ),
    }


def reconcile_metrics(records: DataFrame, confusions: DataFrame) -> DataFrame:
    """Run ten checks on each comparison record against values derived from the run's other metrics."""

    def select_file_records(file_name: str, alias: str) -> DataFrame:
        file_df = records.filter(F.col("file_name") == file_name)
        return file_df.select(*_RECORD_KEYS, F.col("cells").alias(alias))

    def saved_metric_expr(metric: str, map_col: str = "saved") -> str:
        return parse_number(f"{map_col}[{text(metric)}]")

    expected_exprs = {}
    for name in metrics.SCORES:
        expected_exprs["confusion", f"test_{name}"] = name
        expected_exprs["ablation", f"test_{name}"] = saved_metric_expr(
            f"test_{name}", "ablated"
        )
    for name in ("accuracy", "macro_f1"):
        gap = f"{saved_metric_expr(f'train_{name}')} - {saved_metric_expr(f'test_{name}')}"
        expected_exprs["comparison", f"{name}_gap"] = finite_or_null(gap)
    checks = array(
        struct(
            basis=text(basis),
            metric=text(name),
            saved_value=saved_metric_expr(name),
            expected_value=sql,
        )
        for (basis, name), sql in expected_exprs.items()
    )
    status_expr = f"""
        CASE WHEN saved_value IS NULL OR expected_value IS NULL THEN 'unchecked'
             WHEN abs(saved_value - expected_value) <= {double(TOLERANCE)} THEN 'agrees'
             ELSE 'differs' END AS status"""
    non_metric_keys = "'', 'model', 'model_key', 'engineered_features'"
    return (
        select_file_records(COMPARISON_FILE, "saved")
        .filter(f"exists(map_keys(saved), name -> name NOT IN ({non_metric_keys}))")
        .join(select_file_records(ABLATION_FILE, "ablated"), _RECORD_KEYS, "left")
        .join(_score_confusion_matrices(confusions), _MODEL_KEYS, "left")
        .selectExpr(*_RECORD_KEYS, f"inline({checks})")
        .selectExpr("*", status_expr)
    )


def _score_confusion_matrices(confusions: DataFrame) -> DataFrame:
    """Score the matrices with no unparseable cells, casting counts to double to avoid overflow."""
    counts_df = confusions.filter("cell_count > 0").withColumn(
        "cell_count", F.expr("double(cell_count)")
    )
    return metrics.score(counts_df, _MODEL_KEYS).join(
        confusions.filter("cell_count IS NULL"), _MODEL_KEYS, "anti"
    )
