"""Classification metrics. All except log loss are derived from confusion counts.

Predictions are pre-aggregated to counts before the shuffle, so large groups do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedsift.functions.numbers import EPSILON, share
from seedsift.functions.sql import (
    array,
    double,
    to_aliased_columns,
    is_in,
    struct,
    text,
    string_array,
    with_sql_columns,
)

SCORES = ("accuracy", "macro_f1", "macro_precision", "macro_recall")

# Floating-point tolerance: equal means may differ by this much depending on summation order.
_ROUNDING_NOISE = 1e-12


def count_confusion_pairs(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per group, ``true_label`` and ``predicted_label``, skipping null labels."""
    return (
        predictions_df.filter("true_label IS NOT NULL AND predicted_label IS NOT NULL")
        .groupBy(*keys, "true_label", "predicted_label")
        .agg(F.expr("count(*) AS cell_count"))
    )


def _label_score_exprs(tp: str, actual: str, predicted: str) -> dict[str, str]:
    return {
        "precision": share(tp, predicted),
        "recall": share(tp, actual),
        "f1": share(f"2 * {tp}", f"{actual} + {predicted}"),
    }


def score(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute accuracy and macro scores per group, over its observed true and predicted labels."""
    tp_expr = "IF(true_label = predicted_label, cell_count, 0L)"
    label_counts = [
        struct(label="true_label", hits=tp_expr, actual="cell_count", predicted="0L"),
        struct(label="predicted_label", hits="0L", actual="0L", predicted="cell_count"),
    ]
    count_cols = ("hits", "actual", "predicted")
    macro_exprs = {
        f"macro_{name}": f"avg({sql})"
        for name, sql in _label_score_exprs(*count_cols).items()
    }
    return (
        counts_df.selectExpr(*keys, f"inline({array(label_counts)})")
        .groupBy(*keys, "label")
        .agg(*to_aliased_columns({name: f"sum({name})" for name in count_cols}))
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                {
                    "row_count": "sum(actual)",
                    "accuracy": "sum(hits) / sum(actual)",
                    **macro_exprs,
                }
            )
        )
    )


def score_difference(left: str, right: str) -> str:
    """Return SQL for ``left - right``, treating differences within rounding tolerance as 0."""
    diff = f"({left} - {right})"
    return f"IF(abs({diff}) < {double(_ROUNDING_NOISE)}, 0D, {diff})"


def pivot_train_test_scores(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot each group's scores into ``train_`` and ``test_`` columns and add train-test gaps."""
    pivot_exprs = {
        f"{split}_{name}": f"max(IF(split = {text(split)}, {name}, NULL))"
        for split in ("train", "test")
        for name in SCORES
    }
    gap_exprs = {
        f"{name}_gap": score_difference(f"train_{name}", f"test_{name}")
        for name in ("accuracy", "macro_f1")
    }
    return with_sql_columns(
        scores_df.groupBy(*keys).agg(*to_aliased_columns(pivot_exprs)), gap_exprs
    )


def _filter_to_classes(counts_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    return counts_df.filter(is_in("true_label", classes)).filter(
        is_in("predicted_label", classes)
    )


def _sum_counts_where(condition: str) -> str:
    return f"sum(IF({condition}, cell_count, 0L))"


def confusion_matrix(
    counts_df: DataFrame, keys: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """Build each group's matrix with a row and a ``pred_`` column per class, even if unobserved."""
    pivot_exprs = {
        f"pred_{name.lower()}": _sum_counts_where(
            f"observed AND predicted_label = {text(name)}"
        )
        for name in classes
    }
    return (
        _filter_to_classes(counts_df, classes)
        .selectExpr("*", f"explode({string_array(classes)}) AS matrix_row")
        .selectExpr("*", "matrix_row = true_label AS observed")
        .groupBy(*keys, F.expr("matrix_row AS true_label"))
        .agg(*to_aliased_columns(pivot_exprs))
    )


def class_report(
    counts_df: DataFrame, keys: Sequence[str], classes: Sequence[str]
) -> DataFrame:
    """Report each group's per-class scores and support, accuracy, and macro/weighted averages."""
    agg_exprs, entries = {}, []
    for i, label in enumerate(map(text, classes)):
        tp, actual, predicted = (
            f"{prefix}_{i}" for prefix in ("hits", "actual", "predicted")
        )
        agg_exprs[tp] = _sum_counts_where(
            f"true_label = {label} AND predicted_label = {label}"
        )
        agg_exprs[actual] = _sum_counts_where(f"true_label = {label}")
        agg_exprs[predicted] = _sum_counts_where(f"predicted_label = {label}")
        entries.append(
            struct(
                entry=label, **_label_score_exprs(tp, actual, predicted), support=actual
            )
        )
    agg_exprs |= {
        "hits": _sum_counts_where("true_label = predicted_label"),
        "total": "sum(cell_count)",
    }

    def build_summary(entry: str, template: str) -> str:
        scores = {name: template.format(name) for name in ("precision", "recall", "f1")}
        return struct(entry=text(entry), **scores, support="total")

    summaries = [
        build_summary("accuracy", "hits / total"),
        build_summary(
            "macro avg", "aggregate(entries, 0D, (s, e) -> s + e.{}) / size(entries)"
        ),
        build_summary(
            "weighted avg",
            "aggregate(entries, 0D, (s, e) -> s + e.{} * e.support) / total",
        ),
    ]
    return (
        _filter_to_classes(counts_df, classes)
        .groupBy(*keys)
        .agg(*to_aliased_columns(agg_exprs))
        .selectExpr(*keys, "hits", "total", f"{array(entries)} AS entries")
        .selectExpr(*keys, f"inline(concat(entries, {array(summaries)}))")
        .toDF(*keys, "entry", "precision_score", "recall_score", "f1_score", "support")
    )


def top_confusions(
    counts_df: DataFrame, keys: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Return each group's top misclassifications, with their share of errors and of the class."""
    partition_by = ", ".join(keys)
    order_by = "cell_count DESC, true_label, predicted_label"
    return (
        counts_df.repartition(*keys)
        .selectExpr(
            "*",
            f"sum(cell_count) OVER (PARTITION BY {partition_by}, true_label) AS class_rows",
        )
        .filter("true_label <> predicted_label")
        .selectExpr(
            *keys,
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS error_rank",
            "true_label",
            "predicted_label",
            "cell_count AS error_count",
            f"cell_count / sum(cell_count) OVER (PARTITION BY {partition_by}) AS share_of_errors",
            "cell_count / class_rows AS share_of_class",
        )
        .filter(f"error_rank <= {top_n}")
    )


def row_log_loss(classes: Sequence[str]) -> str:
    """Return SQL for a row's log loss from ``true_label`` and ``probabilities``; null if invalid."""
    is_valid = " AND ".join(
        [is_in("true_label", classes), f"size(probabilities) = {len(classes)}"]
        + [f"get(probabilities, {i}) BETWEEN 0 AND 1" for i in range(len(classes))]
    )
    probability = f"element_at(probabilities, int(array_position({string_array(classes)}, true_label)))"
    clipped = (
        f"least(greatest({probability}, {double(EPSILON)}), {double(1 - EPSILON)})"
    )
    return f"IF({is_valid}, -ln({clipped}), NULL)"


def mean_log_loss(losses_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average the ``loss`` column per group, and count its non-null and null values."""
    agg_exprs = {
        "used_rows": "count(loss)",
        "skipped_rows": "count(*) - count(loss)",
        "log_loss": "avg(loss)",
    }
    return losses_df.groupBy(*keys).agg(*to_aliased_columns(agg_exprs))
