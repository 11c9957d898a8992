"""Streaming jobs over labelled rows: cleaning and incremental naive Bayes training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsift.models.gaussian_nb import PARAMETER_SCHEMA, GaussianNB, class_moments
from seedsift.operators import cleaning
from seedsift.runtime import resolve_output_dir
from seedsift.schema import IS_TRAIN, LABEL, MEASURES
from seedsift.sources.merge_table import MergeTable, latest_by
from seedsift.streaming.batches import AVAILABLE_NOW, StreamConfig


def _deduplicate_train_rows(cleaned: DataFrame) -> DataFrame:
    return cleaning.drop_train_duplicates(cleaned).drop("copies")


def stream_ingest_specimens(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Clean incoming rows and merge them into a table with a deduplicated train split.

    Among duplicate train records, the lowest ``row_id`` is kept regardless of arrival order. Rows
    with invalid labels are written to the ``quarantine`` table.
    """
    output = f"{resolve_output_dir(spark, output, 'stream')}/specimens"
    stream_df = pace.read(spark, data_dir, "specimens")

    def clean_records(raw_df: DataFrame) -> DataFrame:
        return cleaning.clean(raw_df).drop("lot_id")

    clean_table = MergeTable(
        spark,
        f"{output}/clean",
        clean_records(stream_df).schema,
        combine=_deduplicate_train_rows,
    )
    quarantine_table = MergeTable(
        spark,
        f"{output}/quarantine",
        cleaning.find_invalid_label_rows(stream_df).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.merge(cleaning.find_invalid_label_rows(batch_df), batch_id)
        clean_table.merge(_deduplicate_train_rows(clean_records(batch_df)), batch_id)

    pace.run(stream_df, output, process_batch)
    return clean_table.read()


def stream_gaussian_nb_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Fit a naive Bayes model incrementally without rereading earlier rows.

    The streaming state is a count, mean and variance per class and measure. Missing values are
    ignored rather than imputed, because computing a median would require all earlier rows.
    """
    output = f"{resolve_output_dir(spark, output, 'stream')}/naive_bayes"
    stream_df = pace.read(spark, data_dir, "measurements")
    train_df = cleaning.nullify_non_finite(
        stream_df.filter(f"{IS_TRAIN} AND {LABEL} IS NOT NULL")
    )
    schema = f"{PARAMETER_SCHEMA}, batch_id bigint"
    parameters_table = MergeTable(
        spark, f"{output}/parameters", schema, combine=latest_by(LABEL, "measure")
    )

    def process_batch(moments_df: DataFrame, batch_id: int) -> None:
        classes, model = GaussianNB().fit_moments(moments_df, MEASURES)
        parameters_df = model.to_frame(spark, classes).coalesce(1)
        parameters_table.merge(
            parameters_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            batch_id,
        )

    pace.run(
        class_moments(train_df, MEASURES, [LABEL]),
        output,
        process_batch,
        mode="complete",
    )
    return parameters_table.read().drop("epsilon", "batch_id")
