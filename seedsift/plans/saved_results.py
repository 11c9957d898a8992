"""Load, validate and chart the result files saved by runs, without training any models.

Each job reads the files from the ``result_tables`` and ``result_files`` listings or, if ``runs``
maps run IDs to directories, from those directories. The saved files are never modified.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsift.operators import saved_figures
from seedsift.runtime import (
    run_in_parallel,
    resolve_output_dir,
    materialize_as_parquet,
    union_all,
)
from seedsift.sources import result_files, result_tables, storage
from seedsift.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

type Runs = Mapping[int, str] | None


def _load_file_listings(
    spark: SparkSession, data_dir: str, runs: Runs
) -> tuple[DataFrame, DataFrame]:
    """Return two file listings: one for the four result tables and one for the other files."""
    if runs is None:
        tables_df = read_table(spark, data_dir, "result_tables").withColumnRenamed(
            "table_id", "file_id"
        )
        return tables_df, read_table(spark, data_dir, "result_files")

    def resolve_results_dir(run_dir: str) -> str:
        return (
            f"{run_dir}/results"
            if storage.exists(spark, f"{run_dir}/results")
            else run_dir
        )

    files_df = result_files.list_result_files(
        spark, {run_id: resolve_results_dir(runs[run_id]) for run_id in runs}
    )
    return files_df, files_df


def _validate_result_tables(tables: DataFrame, output: str) -> DataFrame:
    """Parse and validate the files once, and write rejections to the ``refused_results`` table."""
    validated_df = materialize_as_parquet(
        result_tables.validate_records(tables), "result-records"
    )
    write_table(result_tables.get_rejections(validated_df), output, "refused_results")
    return validated_df


def read_result_tables(
    spark: SparkSession, data_dir: str, output: str | None = None, *, runs: Runs = None
) -> DataFrame:
    """Load the comparison, ablation, robustness and loss tables into one typed, long-format table.

    Columns are matched by name, and the latest record for each key is kept. Rejected files and
    records are written to the ``refused_results`` table with their run and rejection reason.
    """
    tables_df, _ = _load_file_listings(spark, data_dir, runs)
    validated_df = _validate_result_tables(
        tables_df, resolve_output_dir(spark, output, "results")
    )
    return result_tables.unpivot_metrics(result_tables.get_latest_records(validated_df))


def reconcile_saved_results(
    spark: SparkSession, data_dir: str, *, runs: Runs = None
) -> DataFrame:
    """Detect stale or edited metrics in each run's comparison table before it is published.

    Test scores are reconciled against the confusion matrices and the ablation table, and
    overfitting gaps against the comparison table's own scores. Each metric is marked 'agrees',
    'differs', or 'unchecked' if a value is missing.
    """
    tables_df, files_df = _load_file_listings(spark, data_dir, runs)
    latest_df = result_tables.get_latest_records(
        result_tables.validate_records(tables_df)
    )
    return saved_figures.reconcile_metrics(
        latest_df, result_files.confusion_cells(files_df)
    )


def chart_run_folders(
    spark: SparkSession, data_dir: str, output: str | None = None, *, runs: Runs = None
) -> DataFrame:
    """Run the plot stage: write each chart's data points directly from the runs' result files.

    Writes one table per chart under ``chart_points/``. Missing or rejected result tables are
    skipped without affecting the others, and are listed in ``unusable_results``.
    """
    output = resolve_output_dir(spark, output, "plot")
    tables_df, files_df = _load_file_listings(spark, data_dir, runs)
    validated_df = _validate_result_tables(tables_df, output)
    run_ids_df = tables_df.select("run_id").union(files_df.select("run_id"))
    write_table(
        result_tables.find_unusable_tables(validated_df, run_ids_df),
        output,
        "unusable_results",
    )
    log.info(
        "Absent and refused result tables are listed in %s/unusable_results", output
    )
    charts = saved_figures.build_chart_points(
        result_tables.unpivot_metrics(result_tables.get_latest_records(validated_df)),
        result_files.confusion_cells(files_df),
        result_files.top_importances(files_df),
    )

    def export_chart(chart_name: str) -> DataFrame:
        written_df = write_table(
            charts[chart_name], output, f"chart_points/{chart_name}"
        )
        return written_df.select(
            "run_id", F.lit(chart_name).alias("chart"), *written_df.columns[1:]
        )

    return union_all(run_in_parallel(spark, export_chart, charts))


def chart_folders(
    spark: SparkSession, folders: Sequence[str], output: str
) -> DataFrame:
    """Write chart data for result or run output directories, assigning run IDs from 1."""
    return chart_run_folders(
        spark, output, output, runs=dict(enumerate(folders, start=1))
    )
