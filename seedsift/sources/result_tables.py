"""Read the four result tables that runs save as CSV, matching their columns by name.

The input is a file listing with ``run_id``, ``file_name``, ``file_text`` and a ``file_id`` that
increases with each version of a file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedsift.functions.documents import after_first, csv_fields, csv_records
from seedsift.functions.numbers import NUMBER, finite_or_null, full_match
from seedsift.functions.sql import (
    prevent_filter_pushdown,
    is_in,
    text,
    string_array,
    with_sql_columns,
)
from seedsift.sources.result_files import (
    ABLATION_FILE,
    COMPARISON_FILE,
    LOSS_FILE,
    ROBUSTNESS_FILE,
)

KEYS_BY_FILE = {
    COMPARISON_FILE: ("model_key", "engineered_features"),
    ABLATION_FILE: ("model_key", "engineered_features"),
    ROBUSTNESS_FILE: ("model_key", "noise_type", "strength"),
    LOSS_FILE: ("model_key", "epoch"),
}
KEYS = ("model_key", "engineered_features", "noise_type", "strength", "epoch")

_FILE_KEYS_EXPR = "CASE file_name {} END".format(
    " ".join(
        f"WHEN {text(name)} THEN {string_array(keys)}"
        for name, keys in KEYS_BY_FILE.items()
    )
)


def parse_number(cell_expr: str) -> str:
    """Build SQL that parses an entire cell as a finite number, or yields null."""
    return f"IF({full_match(cell_expr, NUMBER)}, {finite_or_null(f'try_cast({cell_expr} AS double)')}, NULL)"


def _parse_key(name: str) -> str:
    cell_expr = f"cells[{text(name)}]"
    cast_exprs = {
        "engineered_features": f"map('true', true, 'false', false)[lower({cell_expr})]",
        "strength": parse_number(cell_expr),
        "epoch": f"IF({full_match(cell_expr, '[0-9]{1,9}')}, try_cast({cell_expr} AS int), NULL)",
    }
    file_names = (file_name for file_name, keys in KEYS_BY_FILE.items() if name in keys)
    return f"""IF({is_in("file_name", file_names)}, {cast_exprs.get(name, f"nullif({cell_expr}, '')")}, NULL)"""


def validate_records(files_df: DataFrame) -> DataFrame:
    """Parse and validate the records in the latest version of each file.

    Each row has typed keys, a ``cells`` map keyed by column name and any rejection ``reason``.
    A file that is rejected or has no records yields one row with a null ``record_number``.
    """
    version_expr = (
        "row_number() OVER (PARTITION BY run_id, file_name ORDER BY file_id DESC)"
    )
    ranked_df = files_df.filter(is_in("file_name", KEYS_BY_FILE)).selectExpr(
        "*", f"{version_expr} AS version"
    )
    lines_df = ranked_df.filter("version = 1").selectExpr(
        "run_id", "file_name", f"{csv_records('file_text')} AS lines"
    )
    file_reason_expr = f"""
        CASE WHEN header IS NULL THEN 'empty_file'
             WHEN size(array_except({_FILE_KEYS_EXPR}, header)) > 0 THEN 'missing_key_column'
             WHEN size(array_distinct(header)) < size(header) THEN 'repeated_column' END"""
    headers_df = with_sql_columns(
        with_sql_columns(lines_df, {"header": csv_fields("get(lines, 0)")}),
        {"reason": file_reason_expr},
    )
    records_df = headers_df.selectExpr(
        "* EXCEPT (lines)",
        f"posexplode_outer(IF(reason IS NULL, {after_first('lines')}, NULL)) AS (place, line)",
    )
    cells_expr = f"""transform(array({csv_fields("line")}), fields ->
        IF(size(fields) = size(header), map_from_arrays(header, fields), NULL))[0]"""
    parsed_df = records_df.selectExpr(
        "run_id",
        "file_name",
        "reason",
        "place + 2 AS record_number",
        f"{cells_expr} AS cells",
    )
    keyed_df = with_sql_columns(
        prevent_filter_pushdown(parsed_df, "cells"),
        {name: _parse_key(name) for name in KEYS},
    )
    valid_key_count_expr = " + ".join(f"int({name} IS NOT NULL)" for name in KEYS)
    reason_expr = f"""
        CASE WHEN record_number IS NULL THEN reason WHEN cells IS NULL THEN 'field_count'
             WHEN {valid_key_count_expr} < size({_FILE_KEYS_EXPR}) THEN 'bad_key' END"""
    return with_sql_columns(keyed_df, {"reason": reason_expr})


def get_rejections(validated_df: DataFrame) -> DataFrame:
    """Return rejected files and records with their reasons. The header counts as record 1."""
    return validated_df.filter("reason IS NOT NULL").select(
        "run_id", "file_name", "record_number", "reason"
    )


def find_unusable_tables(validated_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return each run's result tables that are rejected at file level or missing ('absent')."""
    file_reason_expr = "max(IF(record_number IS NULL, nvl(reason, ''), '')) AS reason"
    present_df = validated_df.groupBy("run_id", "file_name").agg(
        F.expr(file_reason_expr)
    )
    file_names = F.expr(f"explode({string_array(KEYS_BY_FILE)})")
    expected_df = (
        runs_df.select("run_id").distinct().withColumn("file_name", file_names)
    )
    status_df = expected_df.join(present_df, ["run_id", "file_name"], "left")
    return status_df.fillna("absent", "reason").filter("reason <> ''")


def get_latest_records(validated_df: DataFrame) -> DataFrame:
    """Return the ``cells`` of the last valid record for each file and key."""
    valid_df = validated_df.filter("reason IS NULL AND record_number IS NOT NULL")
    latest_cells = F.max_by("cells", "record_number").alias("cells")
    return valid_df.groupBy("run_id", "file_name", *KEYS).agg(latest_cells)


def unpivot_metrics(records_df: DataFrame) -> DataFrame:
    """Unpivot cells to ``metric`` and ``metric_value``, skipping key, model and unnamed columns."""
    return (
        records_df.selectExpr("* EXCEPT (cells)", "explode(cells) AS (metric, cell)")
        .filter(
            f"metric NOT IN ('', 'model') AND NOT array_contains({_FILE_KEYS_EXPR}, metric)"
        )
        .selectExpr("* EXCEPT (cell)", f"{parse_number('cell')} AS metric_value")
    )
