"""Helpers to build small tables and to compare results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seedsift import plain_sql
from seedsift.sources.tables import SCHEMAS


def arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with an input table's declared schema; missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_tables(output_dir: Path, **tables: Sequence[dict]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            arrow_table(table_name, rows), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_plain_sql(job_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a job's plain SQL statement in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        result = connection.sql(plain_sql.render_statement(job_name))
        return list(result.columns), result.fetchall()


def assert_matches_plain_sql(df: DataFrame, job_name: str, data_dir: str) -> None:
    columns, expected = run_plain_sql(job_name, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring row order and floating-point rounding differences."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | list | None)
    ]
    return exact_values, [
        f"{value + 0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted
