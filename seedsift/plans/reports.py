"""Build reports from the saved results of experiment runs, without training any models."""

import logging
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from seedsift.functions.sql import to_aliased_columns, text
from seedsift.models.registry import MODEL_SPECS
from seedsift.operators import results
from seedsift.runtime import run_in_parallel, local_frame, resolve_output_dir, union_all
from seedsift.sources import result_files
from seedsift.sources.merge_table import MergeTable
from seedsift.sources.run_logs import build_report_tables
from seedsift.sources.tables import SCHEMAS, read_table, write_table

log = logging.getLogger(__name__)


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def collect_runs(spark: SparkSession, runs: Mapping[int, str], output: str) -> str:
    """Build the report input tables from run output directories, keyed by run ID.

    Returns the directory under ``output`` to pass to the reports as ``data_dir``.
    """
    result_dirs = {run_id: f"{run_dir}/results" for run_id, run_dir in runs.items()}
    tables = build_report_tables(result_files.list_result_files(spark, result_dirs))
    spec_rows = (
        (spec.key, spec.name, spec.scaled, spec.iterative_loss) for spec in MODEL_SPECS
    )
    tables["model_specs"] = local_frame(spark, spec_rows, SCHEMAS["model_specs"])
    data_dir = f"{output}/report_tables"
    run_in_parallel(
        spark,
        lambda name: write_table(tables[name], data_dir, f"{name}.parquet"),
        tables,
    )
    return data_dir


def rank_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's models by test accuracy and by overfitting gap."""
    return results.rank_accuracy(
        *_read_tables(spark, data_dir, "model_results", "model_specs")
    )


def rank_model_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's models by training time, scoring latency and bundle size."""
    return results.rank_efficiency(read_table(spark, data_dir, "model_results"))


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's scores and costs to compare accuracy against time and size."""
    return results.summarize_models(
        *_read_tables(spark, data_dir, "model_results", "model_specs")
    )


def ablation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ablation chart data, with one bar per run, model and feature set."""
    return results.ablation_bars(
        *_read_tables(spark, data_dir, "model_results", "model_specs")
    )


def ablation_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test accuracy lift from the derived features."""
    return results.ablation_lift(read_table(spark, data_dir, "model_results"))


def robustness_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each result under noise with its model's clean baseline."""
    return results.robustness_drops(read_table(spark, data_dir, "robustness_results"))


def robustness_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the robustness chart data, with one series per run, noise type and model."""
    specs_df = read_table(spark, data_dir, "model_specs")
    return results.robustness_curves(robustness_drops(spark, data_dir), specs_df)


def rank_model_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's models by mean accuracy drop under noise, and flag the most robust."""
    return results.rank_robustness(robustness_drops(spark, data_dir))


def loss_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's training and validation loss curves. The loss log is optional."""
    return results.loss_curves(
        read_table(spark, data_dir, "loss_records", optional=True)
    )


def best_validation_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each loss curve's best validation epoch and the cost of training past it."""
    return results.find_best_epochs(
        read_table(spark, data_dir, "loss_records", optional=True)
    )


def read_confusion_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all saved confusion matrices as heatmap cells."""
    return result_files.confusion_cells(read_table(spark, data_dir, "result_files"))


def top_feature_importances(
    spark: SparkSession, data_dir: str, top: int = 12
) -> DataFrame:
    """Return the top features from each saved feature importance file."""
    return result_files.top_importances(
        read_table(spark, data_dir, "result_files"), top
    )


def read_profile_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten all saved data profiles into one table, to compare data quality across runs.

    Files that cannot be parsed are listed in the ``unreadable_profiles`` table.
    """
    output = resolve_output_dir(spark, output, "report")
    files_df = read_table(spark, data_dir, "result_files")
    write_table(
        result_files.unreadable_profiles(files_df), output, "unreadable_profiles"
    )
    log.info(
        "Profiles that cannot be parsed are listed in %s/unreadable_profiles", output
    )
    return result_files.profile_metrics(files_df)


def check_required_results(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """List each run's missing required result files. With ``strict``, fail if any are missing."""
    status_df = results.check_required_files(
        *_read_tables(spark, data_dir, "experiment_runs", "result_files")
    )
    if strict:
        results.fail_on_missing_files(status_df)
    return status_df


def check_grid_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing results in each run's comparison, ablation and noise grids."""
    table_names = (
        "experiment_runs",
        "model_specs",
        "model_results",
        "robustness_results",
    )
    return results.count_missing_grid_results(
        *_read_tables(spark, data_dir, *table_names)
    )


def report_overview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise each run's best model and training data quality.

    Missing result files are listed in the ``missing_results`` table.
    """
    output = resolve_output_dir(spark, output, "report")
    incomplete_runs_df = check_required_results(spark, data_dir).filter("NOT ready")
    write_table(
        incomplete_runs_df.select("run_id", "missing_files"), output, "missing_results"
    )
    log.info("Runs that lack result files are listed in %s/missing_results", output)
    table_names = ("experiment_runs", "model_results", "model_specs", "result_files")
    runs_df, results_df, specs_df, files_df = _read_tables(
        spark, data_dir, *table_names
    )
    return results.build_run_overview(
        runs_df, results_df, specs_df, result_files.train_quality(files_df)
    )


CHARTS = {
    "accuracy": rank_models,
    "efficiency": rank_model_efficiency,
    "loss": loss_series,
    "robustness": robustness_drops,
    "ablation": ablation_lift,
    "confusion": read_confusion_files,
    "importance": top_feature_importances,
}


def export_chart_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each chart's data table, and return row and model counts per chart and run."""
    output = resolve_output_dir(spark, output, "report")

    def export_chart(chart_name: str) -> DataFrame:
        written_df = write_table(
            CHARTS[chart_name](spark, data_dir), output, f"charts/{chart_name}"
        )
        return written_df.selectExpr(
            f"{text(chart_name)} AS chart", "run_id", "model_key"
        )

    count_exprs = {"row_count": "count(*)", "model_count": "count(DISTINCT model_key)"}
    exported_df = union_all(run_in_parallel(spark, export_chart, CHARTS))
    return exported_df.groupBy("chart", "run_id").agg(*to_aliased_columns(count_exprs))


def report_on_runs(spark: SparkSession, runs: Sequence[str], output: str) -> DataFrame:
    """Write the report and chart tables for run output directories, assigning run IDs from 1."""
    data_dir = collect_runs(spark, dict(enumerate(runs, start=1)), output)
    return export_chart_tables(spark, data_dir, output)


def upsert_model_results(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Upsert the result log into a table with one row per run, model and feature set.

    The log is merged in ``deliveries`` batches in arrival order, so an interruption loses at most
    one batch. Newer records replace stored rows and older ones are ignored, so reruns are
    idempotent and later logs can be merged into the same ``output``.
    """
    results_df = read_table(spark, data_dir, "model_results").drop("inference_timings")
    value_columns = [
        name for name in results_df.columns if name not in results.RESULT_KEYS
    ]

    def deduplicate(df: DataFrame) -> DataFrame:
        return results.get_latest_records(df, results.RESULT_KEYS, value_columns)

    path = f"{resolve_output_dir(spark, output, 'upsert')}/current_results"
    target_table = MergeTable(
        spark, path, deduplicate(results_df).schema, combine=deduplicate
    )
    min_id, max_id = results_df.selectExpr("min(record_id)", "max(record_id)").first()
    if min_id is not None:
        batch_bounds = {
            min_id + (max_id + 1 - min_id) * i // deliveries
            for i in range(deliveries + 1)
        }
        for start, stop in pairwise(sorted(batch_bounds)):
            target_table.merge(
                deduplicate(
                    results_df.filter(f"record_id BETWEEN {start} AND {stop - 1}")
                )
            )
    return target_table.read()
