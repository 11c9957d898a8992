"""Input table schemas and readers, and output table writers."""

import csv
import io
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from seedsift.errors import SchemaError
from seedsift.runtime import local_frame
from seedsift.schema import PASSTHROUGH_COLUMNS, MEASURES, RECORD_COLUMNS
from seedsift.sources import storage

_TEXT_MEASURES = ", ".join(f"{name} string" for name in MEASURES)
_TYPED_MEASURES = ", ".join(f"{name} double" for name in MEASURES)

SCHEMAS = {
    "specimens": f"""
        row_id bigint, lot_id bigint, split string, {_TEXT_MEASURES}, class_label string""",
    "split_files": "file_id bigint, file_path string, split string, file_text string",
    "measurements": f"measurement_id bigint, split string, {_TYPED_MEASURES}, class_label string",
    "new_scans": f"scan_id bigint, lot_id bigint, scanned_at timestamp_ntz, {_TEXT_MEASURES}",
    "predictions": """
        prediction_id bigint, eval_id bigint, model_key string, split string, true_label string,
        predicted_label string, probabilities array<double>, scored_at timestamp_ntz""",
    "experiment_runs": "run_id bigint, started_at timestamp_ntz, remark string",
    "model_specs": "model_key string, model_name string, scaled boolean, iterative_loss boolean",
    "model_results": """
        record_id bigint, run_id bigint, model_key string, engineered_features boolean,
        train_accuracy double, train_macro_f1 double, train_macro_precision double,
        train_macro_recall double, test_accuracy double, test_macro_f1 double,
        test_macro_precision double, test_macro_recall double, train_seconds double,
        inference_timings array<double>, test_rows bigint, model_bytes bigint,
        written_at timestamp_ntz""",
    "robustness_results": """
        record_id bigint, run_id bigint, model_key string, noise_type string, strength double,
        test_accuracy double, test_macro_f1 double, train_seconds double,
        written_at timestamp_ntz""",
    "loss_records": """
        record_id bigint, run_id bigint, model_key string, epoch int, train_loss double,
        val_loss double, written_at timestamp_ntz""",
    "result_files": "file_id bigint, run_id bigint, file_name string, file_text string",
    "result_tables": "table_id bigint, run_id bigint, file_name string, file_text string",
}

# An explicit schema would read a missing measure as null, so validate these tables' stored columns.
_CHECKED_COLUMNS = {
    "specimens": RECORD_COLUMNS,
    "measurements": RECORD_COLUMNS,
    "new_scans": MEASURES,
}


def require_columns(
    df: DataFrame,
    expected: Sequence[str],
    ignoring: Sequence[str] = PASSTHROUGH_COLUMNS,
) -> None:
    """Raise ``SchemaError`` unless the data columns match ``expected`` in name, case and order."""
    actual = [name for name in df.columns if name in expected or name not in ignoring]
    if actual != list(expected):
        raise SchemaError(f"Expected the columns {list(expected)}, found {actual}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, optional: bool = False
) -> DataFrame:
    """Read an input table. If ``optional``, a missing or zero-byte table is read as empty."""
    path = table_path(data_dir, name)
    exists = storage.exists(spark, path)
    if optional and not (exists and storage.size_bytes(spark, path)):
        return local_frame(spark, [], SCHEMAS[name])
    if not exists:
        raise FileNotFoundError(f"The table {path} does not exist")
    if name not in _CHECKED_COLUMNS:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    df = spark.read.parquet(path)
    require_columns(df, _CHECKED_COLUMNS[name])
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Read an input table as a file stream, about ``batch_bytes`` per micro-batch.

    The columns of existing files are validated as in ``read_table``.
    """
    if name in _CHECKED_COLUMNS:
        read_table(spark, data_dir, name, optional=True)
    # The file source requires a directory or a glob; a glob also supports single-file tables.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(glob_pattern)


def write_table(
    df: DataFrame, output_dir: str, name: str, divided_by: str | None = None
) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` under ``output_dir`` and read it back.

    A rerun overwrites the table. ``divided_by`` names a non-null string column to partition by.
    """
    path = f"{output_dir}/{name}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=divided_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
    # Partition directory names do not distinguish empty strings from nulls.
    return stored_df.fillna("", [divided_by]) if divided_by else stored_df


def write_csv_file(
    spark: SparkSession, path: str, header: Sequence[str], rows: Iterable[Sequence]
) -> None:
    """Write a fixed-size result, such as one row per model or class, as a single CSV file."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
    storage.write_text(spark, path, buffer.getvalue())
