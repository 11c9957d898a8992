"""Streaming jobs over experiment logs: daily scores and the best model per run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsift.operators import metrics, results
from seedsift.runtime import resolve_output_dir
from seedsift.sources.merge_table import MergeTable, latest_by
from seedsift.streaming.batches import (
    AVAILABLE_NOW,
    StreamConfig,
    cached,
    deduplicate_batch,
)

_DAILY_KEYS = ("score_date", "model_key", "split")
_DAILY_KEY_SCHEMA = "score_date date, model_key string, split string"
_CONFUSION_KEYS = (*_DAILY_KEYS, "true_label", "predicted_label")
_CONFUSION_SCHEMA = (
    f"{_DAILY_KEY_SCHEMA}, true_label string, predicted_label string, cell_count bigint"
)
_SCORE_SCHEMA = f"""
    {_DAILY_KEY_SCHEMA}, row_count bigint, accuracy double, macro_f1 double, batch_id bigint"""
_RECORD_SCHEMA = (
    "run_id bigint, model_key string, test_accuracy double, written_at timestamp_ntz"
)


def _sum_confusion_counts(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*_CONFUSION_KEYS).agg(F.expr("sum(cell_count) AS cell_count"))


def stream_model_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track each model's daily accuracy and macro F1 per split as predictions are logged.

    Scores are not additive, but confusion counts are. Each batch increments the stored counts,
    which are then used to recompute the scores for the affected days.
    """
    output = f"{resolve_output_dir(spark, output, 'stream')}/model_scores"
    seen_table = MergeTable(
        spark, f"{output}/seen", "prediction_id bigint", bucket_by="prediction_id"
    )
    confusion_table = MergeTable(
        spark, f"{output}/confusions", _CONFUSION_SCHEMA, combine=_sum_confusion_counts
    )
    scores_table = MergeTable(
        spark, f"{output}/scores", _SCORE_SCHEMA, combine=latest_by(*_DAILY_KEYS)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("score_date", F.expr("date(scored_at)"))
        # Commit the IDs last so that a replayed batch's rows are not dropped as duplicates.
        with cached(
            deduplicate_batch(
                dated_df.select("prediction_id", *_CONFUSION_KEYS), seen_table
            )
        ) as new_df:
            confusion_table.merge(
                metrics.count_confusion_pairs(new_df, _DAILY_KEYS), batch_id
            )
            affected_df = confusion_table.read().join(
                new_df.select(*_DAILY_KEYS).distinct(), list(_DAILY_KEYS), "left_semi"
            )
            scores_df = metrics.score(affected_df, _DAILY_KEYS).selectExpr(
                *_DAILY_KEYS,
                "row_count",
                "accuracy",
                "macro_f1",
                f"{batch_id}L AS batch_id",
            )
            scores_table.merge(scores_df, batch_id)
            seen_table.merge(new_df.select("prediction_id"), batch_id)

    pace.run(pace.read(spark, data_dir, "predictions"), output, process_batch)
    return scores_table.read().drop("batch_id")


def _get_latest_records(records: DataFrame) -> DataFrame:
    value_columns = ("test_accuracy", "written_at", "record_id")
    return results.get_latest_records(records, results.MODEL_KEYS, value_columns)


def stream_best_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track the best model of each run as results arrive.

    A refit can lower the best model's score, so the latest record of every model is stored and
    the best model is recomputed for each affected run. A run that loses its last candidate is
    deleted by a tombstone row with a ``candidate_count`` of 0.
    """
    output = f"{resolve_output_dir(spark, output, 'stream')}/best_model"
    records_table = MergeTable(
        spark,
        f"{output}/records",
        f"{_RECORD_SCHEMA}, record_id bigint",
        _get_latest_records,
        "run_id",
    )
    schema = f"{_RECORD_SCHEMA}, candidate_count bigint, batch_id bigint"
    best_models_table = MergeTable(
        spark, f"{output}/leaders", schema, combine=latest_by("run_id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_table.merge(_get_latest_records(batch_df), batch_id)
        affected_df = records_table.read_for(batch_df).join(
            batch_df.select("run_id").distinct(), "run_id", "semi"
        )
        best_models_df = results.select_best_models(affected_df.drop("record_id"))
        best_models_table.merge(
            best_models_df.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
        )

    stream_df = pace.read(spark, data_dir, "model_results")
    pace.run(stream_df.filter("engineered_features"), output, process_batch)
    return best_models_table.read().filter("candidate_count > 0").drop("batch_id")
