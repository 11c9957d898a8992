"""Parse the result tables saved by pipeline stages into the log tables used by reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seedsift.errors import DataError
from seedsift.functions.sql import text, with_sql_columns
from seedsift.sources import result_tables
from seedsift.sources.result_files import (
    ABLATION_FILE,
    COMPARISON_FILE,
    LOSS_FILE,
    ROBUSTNESS_FILE,
)
from seedsift.sources.tables import SCHEMAS

_RESULT_COLUMNS = """
    train_accuracy train_macro_f1 train_macro_precision train_macro_recall test_accuracy
    test_macro_f1 test_macro_precision test_macro_recall train_seconds inference_seconds
    inference_ms_per_sample model_size_mb"""
_ROBUSTNESS_COLUMNS = (
    "test_accuracy test_macro_f1 accuracy_drop macro_f1_drop train_seconds"
)
_LOSS_COLUMNS = "train_loss val_loss"


def _parse_records(
    files_df: DataFrame, metric_columns: str, file_name: str
) -> DataFrame:
    """Parse files named ``file_name`` into records with keys and numeric ``metric_columns``."""
    matching_df = files_df.filter(F.col("file_name") == file_name)
    records_df = result_tables.get_latest_records(
        result_tables.validate_records(matching_df)
    )
    metric_exprs = {
        column: result_tables.parse_number(f"cells[{text(column)}]")
        for column in metric_columns.split()
    }
    record_id_expr = f"xxhash64(run_id, file_name, {', '.join(result_tables.KEYS)})"
    timestamped_df = records_df.join(
        matching_df.select("run_id", "written_at"), "run_id"
    )
    return with_sql_columns(
        timestamped_df, metric_exprs | {"record_id": record_id_expr}
    ).drop("cells")


def _parse_model_results(files_df: DataFrame) -> DataFrame:
    """Combine the comparison and ablation results.

    If a fit appears in both, the comparison takes precedence because it timed one fit at a time.
    """
    comparison_df = _parse_records(files_df, _RESULT_COLUMNS, COMPARISON_FILE)
    join_keys = ["run_id", "model_key", "engineered_features"]
    ablation_only_df = _parse_records(files_df, _RESULT_COLUMNS, ABLATION_FILE).join(
        comparison_df, join_keys, "left_anti"
    )
    derived_exprs = {
        "inference_timings": "array(inference_seconds)",
        "test_rows": "bigint(round(try_divide(inference_seconds * 1000, inference_ms_per_sample)))",
        "model_bytes": "bigint(round(model_size_mb * 1024 * 1024))",
    }
    return with_sql_columns(comparison_df.unionByName(ablation_only_df), derived_exprs)


def _parse_robustness_results(files_df: DataFrame) -> DataFrame:
    """Return the noisy results and each model's baseline, derived as any score plus its drop."""
    noisy_df = _parse_records(files_df, _ROBUSTNESS_COLUMNS, ROBUSTNESS_FILE)
    baseline_exprs = {
        "record_id": "xxhash64(run_id, model_key)",
        "noise_type": "'clean'",
        "strength": "0D",
        "test_accuracy": "test_accuracy + accuracy_drop",
        "test_macro_f1": "test_macro_f1 + macro_f1_drop",
    }
    return noisy_df.unionByName(
        with_sql_columns(
            noisy_df.dropDuplicates(["run_id", "model_key"]), baseline_exprs
        )
    )


def build_report_tables(files_df: DataFrame) -> dict[str, DataFrame]:
    """Build the run, log and file tables from the output of ``list_result_files``.

    Columns are matched by name. A table or record that cannot be parsed fails the job.
    """
    if rejection := result_tables.get_rejections(
        result_tables.validate_records(files_df)
    ).first():
        raise DataError(
            f"Cannot read {rejection.file_name} of run {rejection.run_id}: {rejection.reason}"
        )
    runs_df = files_df.groupBy("run_id").agg(F.min("written_at").alias("started_at"))
    tables = {
        "experiment_runs": runs_df,
        "model_results": _parse_model_results(files_df),
        "robustness_results": _parse_robustness_results(files_df),
        "loss_records": _parse_records(files_df, _LOSS_COLUMNS, LOSS_FILE),
        "result_files": files_df,
    }
    return {
        name: df.to(StructType.fromDDL(SCHEMAS[name])) for name, df in tables.items()
    }
