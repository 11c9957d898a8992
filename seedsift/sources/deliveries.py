"""Read labelled CSV data from files in storage or from file contents in the ``split_files`` table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsift.errors import DataError, SchemaError
from seedsift.functions.documents import (
    after_first,
    csv_fields,
    csv_records,
    has_field_count,
)
from seedsift.functions.labels import is_valid_class, repaired_label
from seedsift.functions.sql import array, text, string_array, with_sql_columns
from seedsift.runtime import materialize, union_all
from seedsift.schema import CSV_HEADER, LABEL, RECORD_COLUMNS, SPLITS
from seedsift.sources import storage
from seedsift.sources.tables import read_table, table_path

_RECORD_SCHEMA = ", ".join(f"{name} string" for name in RECORD_COLUMNS)
_FILE_SCHEMA = ", ".join(f"{name} string" for name in CSV_HEADER)
_EXPECTED_HEADER = string_array(CSV_HEADER)
_HEADER = csv_fields(f"get({csv_records('file_text')}, 0)")
_CSV_OPTIONS = """map('escape', '"')"""


def check_headers(files_df: DataFrame) -> DataFrame:
    """Compare the header of each ``file_text`` with the expected header and report differences."""
    other_columns = [name for name in files_df.columns if name != "file_text"]
    # Wrap in explode so the header is parsed once, regardless of downstream filters.
    headers_df = files_df.selectExpr(
        *other_columns, f"explode(array(coalesce({_HEADER}, array()))) AS header"
    )
    return headers_df.selectExpr(
        *other_columns,
        f"""CASE WHEN size(header) = 0 THEN 'empty'
                 WHEN header = {_EXPECTED_HEADER} THEN 'ok'
                 WHEN sort_array(header) = sort_array({_EXPECTED_HEADER}) THEN 'reordered'
                 ELSE 'mismatch' END AS status""",
        "size(header) AS column_count",
        f"array_except({_EXPECTED_HEADER}, header) AS missing_columns",
        f"filter(header, name -> NOT array_contains({_EXPECTED_HEADER}, name)) AS unexpected_columns",
    )


def _parse_records(files_df: DataFrame) -> DataFrame:
    """Parse files with a valid header into rows of raw line, fields and any rejection reason."""
    records_df = files_df.filter(f"{_HEADER} <=> {_EXPECTED_HEADER}").selectExpr(
        "file_id",
        "file_path",
        "split",
        f"posexplode({after_first(csv_records('file_text'))}) AS (place, record)",
    )
    # Check the field count first: the CSV parser fails the job on many thousands of fields.
    records_df = with_sql_columns(
        records_df, {"is_complete": has_field_count("record", len(RECORD_COLUMNS))}
    )
    fields_expr = f"from_csv(IF(is_complete, record, NULL), {text(_RECORD_SCHEMA)}, {_CSV_OPTIONS})"
    reason_expr = f"""CASE WHEN NOT is_complete THEN 'wrong field count'
                      WHEN NOT {is_valid_class(repaired_label(LABEL))} THEN 'invalid label' END"""
    return with_sql_columns(
        records_df.selectExpr("*", f"inline({array([fields_expr])})"),
        {"reason": reason_expr},
    )


def get_valid_records(files_df: DataFrame) -> DataFrame:
    """Return the string fields of records with a valid file header, 17 fields and a valid label."""
    return (
        _parse_records(files_df)
        .filter("reason IS NULL")
        .select("file_id", "split", *RECORD_COLUMNS)
    )


def get_rejections(files_df: DataFrame) -> DataFrame:
    """Return one row per rejected file or record, with its path and rejection reason."""
    rejected_files_df = (
        check_headers(files_df)
        .filter("status <> 'ok'")
        .selectExpr("file_id", "file_path", "concat('header ', status) AS reason")
    )
    rejected_records_df = (
        _parse_records(files_df)
        .filter("reason IS NOT NULL")
        .selectExpr(
            "file_id", "file_path", "reason", "place + 1 AS record_number", "record"
        )
    )
    return rejected_files_df.unionByName(rejected_records_df, allowMissingColumns=True)


def fail_on_rejections(rejections_df: DataFrame) -> None:
    """Enforce strict mode: raise ``DataError`` for the first rejection, with its file path."""
    rejection = rejections_df.orderBy("file_id", "record_number").first()
    if rejection:
        location = (
            f", record {rejection.record_number}" if rejection.record_number else ""
        )
        raise DataError(f"{rejection.file_path}{location}: {rejection.reason}")


def read_split_csv(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read one CSV file per split, of any size, into the ``specimens`` schema.

    An invalid header or a record with the wrong field count fails the job. Rows are materialized
    after ID assignment so that ``row_id`` is stable across later jobs and task retries.
    """
    split_dfs = []
    for split, path in paths.items():
        header = spark.read.csv(path, header=True, escape='"').columns
        if header != list(CSV_HEADER):
            raise SchemaError(
                f"{path}: expected the columns {list(CSV_HEADER)}, found {header}"
            )
        raw_df = spark.read.csv(
            path, _FILE_SCHEMA, header=True, escape='"', mode="FAILFAST"
        )
        split_dfs.append(
            raw_df.toDF(*RECORD_COLUMNS).select(
                F.lit(split).alias("split"), *RECORD_COLUMNS
            )
        )
    specimens_df = union_all(split_dfs).selectExpr(
        "monotonically_increasing_id() + 1 AS row_id", "bigint(NULL) AS lot_id", "*"
    )
    return materialize(specimens_df)


def specimen_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return the ``specimens`` table path, falling back to one CSV path per split."""
    specimens_path = table_path(data_dir, "specimens")
    if storage.exists(spark, specimens_path):
        return {"specimens": specimens_path}
    file_names = storage.list_names(spark, data_dir)
    files_by_split = {
        split: [name for name in file_names if name.endswith(f"{split}.csv")]
        for split in SPLITS
    }
    if any(len(matches) != 1 for matches in files_by_split.values()):
        raise FileNotFoundError(
            f"Found neither {specimens_path} nor one file each of *train.csv, *val.csv and *test.csv there"
        )
    return {split: f"{data_dir}/{name}" for split, (name,) in files_by_split.items()}


def read_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled rows of all splits, leaving measures as strings."""
    paths = specimen_paths(spark, data_dir)
    if "specimens" in paths:
        return read_table(spark, data_dir, "specimens")
    return read_split_csv(spark, paths)
