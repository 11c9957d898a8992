"""Score the logged predictions of earlier evaluations."""

from pyspark.sql import DataFrame, SparkSession

from seedsift.operators import metrics
from seedsift.runtime import resolve_output_dir
from seedsift.schema import CLASSES, IS_TEST, IS_TRAIN
from seedsift.sources.tables import read_table, write_table

_MODEL_KEYS = ("eval_id", "model_key")
_MODEL_SPLIT_KEYS = (*_MODEL_KEYS, "split")


def _load_confusion_counts(
    spark: SparkSession, data_dir: str, where: str = "true"
) -> DataFrame:
    """Compute confusion counts per evaluation, model and split from deduplicated predictions.

    Rows with the same ID are exact duplicates, so ``distinct`` on the needed columns removes them.
    """
    predictions_df = read_table(spark, data_dir, "predictions").filter(where)
    labels_df = predictions_df.select(
        "prediction_id", *_MODEL_SPLIT_KEYS, "true_label", "predicted_label"
    )
    return metrics.count_confusion_pairs(labels_df.distinct(), _MODEL_SPLIT_KEYS)


def classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and macro precision, recall and F1 per evaluation, model and split."""
    return metrics.score(_load_confusion_counts(spark, data_dir), _MODEL_SPLIT_KEYS)


def class_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the per-class scores on the test split, with their averages."""
    report_df = metrics.class_report(
        _load_confusion_counts(spark, data_dir, IS_TEST), _MODEL_KEYS, CLASSES
    )
    output = resolve_output_dir(spark, output, "evaluate")
    return write_table(report_df, output, "class_reports", divided_by="model_key")


def confusion_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each model's full confusion matrix on the test split."""
    matrices_df = metrics.confusion_matrix(
        _load_confusion_counts(spark, data_dir, IS_TEST), _MODEL_KEYS, CLASSES
    )
    output = resolve_output_dir(spark, output, "evaluate")
    return write_table(
        matrices_df, output, "confusion_matrices", divided_by="model_key"
    )


def top_confusions(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return each model's most frequent misclassifications on the test split."""
    return metrics.top_confusions(
        _load_confusion_counts(spark, data_dir, IS_TEST), _MODEL_KEYS, top
    )


def overfitting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's train and test scores and the gap between them."""
    counts_df = _load_confusion_counts(spark, data_dir, f"{IS_TRAIN} OR {IS_TEST}")
    return metrics.pivot_train_test_scores(
        metrics.score(counts_df, _MODEL_SPLIT_KEYS), _MODEL_KEYS
    ).select(
        *_MODEL_KEYS,
        "train_accuracy",
        "test_accuracy",
        "accuracy_gap",
        "train_macro_f1",
        "test_macro_f1",
        "macro_f1_gap",
    )


def multiclass_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss per evaluation, model and split from the logged probabilities.

    The per-row loss is computed first, so deduplication does not shuffle the probability arrays.
    """
    losses_df = read_table(spark, data_dir, "predictions").selectExpr(
        "prediction_id", *_MODEL_SPLIT_KEYS, f"{metrics.row_log_loss(CLASSES)} AS loss"
    )
    return metrics.mean_log_loss(losses_df.distinct(), _MODEL_SPLIT_KEYS)
