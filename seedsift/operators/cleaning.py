"""Parse raw text into numbers and valid class labels, and deduplicate records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedsift.errors import DataError
from seedsift.functions.labels import is_valid_class, repaired_label
from seedsift.functions.numbers import finite_or_null, first_number
from seedsift.functions.sql import to_aliased_columns, quoted, with_sql_columns
from seedsift.schema import IS_TRAIN, LABEL, MEASURES, RECORD_COLUMNS
from seedsift.sources.tables import require_columns


def extract_numbers(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Replace each text value with the first number it contains, or null if there is none."""
    return with_sql_columns(df, {name: first_number(quoted(name)) for name in columns})


def nullify_non_finite(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Replace NaN and infinite values with null so they do not propagate through aggregates."""
    return with_sql_columns(
        df, {name: finite_or_null(quoted(name)) for name in columns}
    )


def repair_labels(df: DataFrame) -> DataFrame:
    """Repair labels and drop rows whose label is still not a valid class."""
    return with_sql_columns(df, {LABEL: repaired_label(LABEL)}).filter(
        is_valid_class(LABEL)
    )


def clean(raw_df: DataFrame) -> DataFrame:
    """Validate required columns, repair labels and extract numbers from raw labelled rows."""
    require_columns(raw_df, RECORD_COLUMNS)
    return extract_numbers(repair_labels(raw_df))


def find_invalid_label_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean`` rejects, with raw and repaired labels and the reason."""
    invalid_df = (
        with_sql_columns(raw_df, {"repaired_label": repaired_label(LABEL)})
        .filter(f"NOT {is_valid_class('repaired_label')}")
        .withColumnRenamed(LABEL, "raw_label")
    )
    return with_sql_columns(
        invalid_df, {"reason": "IF(repaired_label <> '', 'unknown', 'missing')"}
    )


def fail_on_invalid_labels(invalid_df: DataFrame) -> None:
    """Strict mode: raise ``DataError`` for the first row of ``find_invalid_label_rows``, if any."""
    first_row = (
        invalid_df.select("row_id", "raw_label", "repaired_label")
        .orderBy("row_id")
        .first()
    )
    if first_row:
        raise DataError(
            f"Row {first_row.row_id}: the label {first_row.raw_label!r}, "
            f"repaired to {first_row.repaired_label!r}, is no valid class"
        )


def drop_train_duplicates(cleaned_df: DataFrame) -> DataFrame:
    """Deduplicate train records, keeping the lowest ``row_id`` and adding a ``copies`` count.

    Rows in other splits get a unique grouping key, so one scan handles all splits. Partial
    aggregation combines duplicates before the shuffle, regardless of how many there are.
    """
    passthrough_columns = [
        name
        for name in cleaned_df.columns
        if name not in ("row_id", "split", *RECORD_COLUMNS)
    ]
    passthrough_exprs = {
        name: f"min_by({quoted(name)}, row_id)" for name in passthrough_columns
    }
    return (
        cleaned_df.groupBy(
            "split",
            *RECORD_COLUMNS,
            F.expr(f"IF({IS_TRAIN}, NULL, row_id) AS held_out_id"),
        )
        .agg(
            *to_aliased_columns(
                {"row_id": "min(row_id)", **passthrough_exprs, "copies": "count(*)"}
            )
        )
        .select(*cleaned_df.columns, "copies")
    )


def count_duplicates(raw_df: DataFrame) -> DataFrame:
    """Count duplicate records with valid labels per split, before and after cleaning."""
    raw_counts_df = (
        raw_df.filter(is_valid_class(repaired_label(LABEL)))
        .groupBy("split", *RECORD_COLUMNS)
        .agg(F.expr("count(*) AS copies"))
    )
    cleaned_counts_df = (
        extract_numbers(with_sql_columns(raw_counts_df, {LABEL: repaired_label(LABEL)}))
        .groupBy("split", *RECORD_COLUMNS)
        .agg(*to_aliased_columns({"copies": "sum(copies)", "spellings": "count(*)"}))
    )
    count_exprs = {
        "row_count": "sum(copies)",
        "raw_duplicates": "sum(copies - spellings)",
        "clean_duplicates": "sum(copies - 1)",
        "uncovered_duplicates": "sum(spellings - 1)",
    }
    return cleaned_counts_df.groupBy("split").agg(*to_aliased_columns(count_exprs))
