"""Data quality metrics for raw cells, raw labels and typed values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedsift.functions.labels import is_valid_class, repaired_label
from seedsift.functions.numbers import NUMBER, finite_or_null, full_match
from seedsift.functions.sql import to_aliased_columns, text, with_sql_columns
from seedsift.operators.preprocessing import Preprocessor
from seedsift.operators.quantiles import unpivot_measures
from seedsift.schema import LABEL, MEASURES

# Order matters: each trimmed cell is counted under the first matching category.
_CELL_KINDS = {
    "blank_cells": "cell IS NULL OR cell = ''",
    "question_cells": "cell = '?'",
    "plain_cells": full_match("cell", NUMBER),
    "unit_cells": full_match("cell", f"{NUMBER} *[cC][mM]"),
    "embedded_cells": f"cell RLIKE {text(NUMBER)}",
    "unreadable_cells": "true",
}


def count_dirty_cells(
    raw_df: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Count the text cells in each category, per split and measure."""
    when_clauses = (
        f"WHEN {condition} THEN {kind}"
        for kind, condition in enumerate(_CELL_KINDS.values())
    )
    count_exprs = {
        name: f"count_if(kind = {kind})" for kind, name in enumerate(_CELL_KINDS)
    }
    return (
        unpivot_measures(raw_df, columns, ["split"])
        .selectExpr("split", "measure", "trim(value) AS cell")
        .selectExpr("split", "measure", f"CASE {' '.join(when_clauses)} END AS kind")
        .groupBy("split", "measure")
        .agg(*to_aliased_columns(count_exprs))
    )


def count_label_spellings(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw label with its repaired value, status, count and first row ID."""
    spellings_df = raw_df.groupBy(F.col(LABEL).alias("raw_label")).agg(
        *to_aliased_columns({"row_count": "count(*)", "first_row_id": "min(row_id)"})
    )
    return with_sql_columns(
        spellings_df, {"repaired_label": repaired_label("raw_label")}
    ).selectExpr(
        "raw_label",
        "repaired_label",
        f"""CASE WHEN {is_valid_class("raw_label")} THEN 'clean'
                 WHEN {is_valid_class("repaired_label")} THEN 'repaired' ELSE 'invalid' END AS status""",
        "row_count",
        "first_row_id",
    )


def count_outliers(typed_df: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Count null, non-finite, non-positive and out-of-bounds values per split and measure."""
    count_exprs = {
        "null_cells": "count_if(value IS NULL)",
        "nan_cells": "count_if(isnan(value))",
        "infinite_cells": "count_if(abs(value) = double('inf'))",
        "non_positive_cells": "count_if(number <= 0)",
        "below_cells": "count_if(number < lower_bound)",
        "above_cells": "count_if(number > upper_bound)",
    }
    values_df = with_sql_columns(
        unpivot_measures(typed_df, preprocessor.features, ["split"]),
        {"number": finite_or_null("value")},
    )
    # The bounds table has one row per measure, so it is safe to broadcast.
    bounds_df = F.broadcast(preprocessor.to_frame(typed_df.sparkSession))
    joined_df = values_df.join(bounds_df, "measure")
    return joined_df.groupBy("split", "measure").agg(*to_aliased_columns(count_exprs))
