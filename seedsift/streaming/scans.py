"""Streaming jobs over unlabelled scans: predictions and an hourly data quality profile."""

from pyspark.sql import DataFrame, SparkSession

from seedsift.functions.numbers import finite_or_null
from seedsift.functions.sql import double, to_aliased_columns, with_sql_columns
from seedsift.models.bundle import ModelBundle, read_manifest
from seedsift.models.registry import NAIVE_BAYES
from seedsift.operators.cleaning import extract_numbers
from seedsift.operators.profiling import MOMENTS
from seedsift.operators.quantiles import unpivot_measures
from seedsift.plans.scoring import save_bundles
from seedsift.runtime import resolve_output_dir
from seedsift.schema import MEASURES
from seedsift.sources.merge_table import MergeTable
from seedsift.streaming.batches import (
    AVAILABLE_NOW,
    StreamConfig,
    cached,
    deduplicate_batch,
)

_PREDICTION_SCHEMA = """
    scan_id bigint, lot_id bigint, scanned_at timestamp_ntz, predicted_label string,
    confidence double"""
_PROFILE_SCHEMA = """
    hour_start timestamp_ntz, measure string, scan_count bigint, missing_count bigint, mean double,
    std double, min_value double, max_value double"""
# Avoid date_trunc: it converts through the session time zone and mishandles DST transitions.
_HOUR_START = (
    "timestampadd(HOUR, hour(scanned_at), CAST(date(scanned_at) AS timestamp_ntz))"
)


def stream_score_scans(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamConfig = AVAILABLE_NOW,
    *,
    bundle: str | None = None,
) -> DataFrame:
    """Classify incoming scans with a saved model bundle and store each prediction exactly once.

    Without ``bundle``, the first run fits naive Bayes on the labelled splits; later runs reuse it.
    """
    output = f"{resolve_output_dir(spark, output, 'stream')}/scan_scores"
    predictions_table = MergeTable(
        spark, f"{output}/predictions", _PREDICTION_SCHEMA, bucket_by="scan_id"
    )
    if bundle is None:
        bundle = f"{output}/models/{NAIVE_BAYES.key}"
        if not (
            read_manifest(spark, bundle)
            or save_bundles(spark, data_dir, output, NAIVE_BAYES)
        ):
            return predictions_table.read()
    classifier = ModelBundle.load(spark, bundle)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scans_df = deduplicate_batch(extract_numbers(batch_df), predictions_table)
        predictions_df = classifier.classify_measures(scans_df, "scan_id").selectExpr(
            "* EXCEPT (probabilities)", "array_max(probabilities) AS confidence"
        )
        predictions_table.merge(predictions_df, batch_id)

    pace.run(pace.read(spark, data_dir, "new_scans"), output, process_batch)
    return predictions_table.read()


def _build_hourly_profiles(scans_df: DataFrame) -> DataFrame:
    count_exprs = {"scan_count": "count(*)", "missing_count": "count(*) - count(value)"}
    unpivoted_df = unpivot_measures(
        with_sql_columns(scans_df, {"hour_start": _HOUR_START}),
        MEASURES,
        ["hour_start"],
    )
    return unpivoted_df.groupBy("hour_start", "measure").agg(
        *to_aliased_columns(count_exprs | MOMENTS)
    )


def _combine_profiles(parts: DataFrame) -> DataFrame:
    """Merge partial profiles per hour, adding the within- and between-group sums of squares."""
    hour_window = "OVER (PARTITION BY hour_start, measure)"
    counts_df = with_sql_columns(parts, {"n": "scan_count - missing_count"})
    weighted_df = with_sql_columns(
        counts_df, {"share": f"try_divide(n, sum(n) {hour_window})"}
    )
    pooled_df = with_sql_columns(
        weighted_df, {"pooled_mean": f"sum(share * mean) {hour_window}"}
    )

    def build_std_expr(scale: str) -> str:
        ss_within = f"coalesce(pow(std / {scale}, 2) * (n - 1), 0)"
        ss_between = f"n * pow(mean / {scale} - pooled_mean / {scale}, 2)"
        return f"sqrt(sum({ss_within} + {ss_between}) / (sum(n) - 1)) * {scale}"

    std_expr = f"coalesce({finite_or_null(build_std_expr('1D'))}, {build_std_expr(double(2.0**600))})"
    agg_exprs = {
        "scan_count": "sum(scan_count)",
        "missing_count": "sum(missing_count)",
        "mean": "first(pooled_mean)",
        "std": f"""CASE WHEN sum(n) < 2 THEN NULL WHEN min(min_value) = max(max_value) THEN 0D
                        ELSE {std_expr} END""",
        "min_value": "min(min_value)",
        "max_value": "max(max_value)",
    }
    return pooled_df.groupBy("hour_start", "measure").agg(
        *to_aliased_columns(agg_exprs)
    )


def stream_scan_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an hourly profile of each measure. Late scans are counted by event time."""
    output = f"{resolve_output_dir(spark, output, 'stream')}/scan_profile"
    seen_table = MergeTable(
        spark, f"{output}/seen", "scan_id bigint", bucket_by="scan_id"
    )
    profile_table = MergeTable(
        spark, f"{output}/profile", _PROFILE_SCHEMA, combine=_combine_profiles
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Commit the IDs last so that a replayed batch's scans are not dropped as duplicates.
        with cached(
            deduplicate_batch(extract_numbers(batch_df.drop("lot_id")), seen_table)
        ) as scans_df:
            profile_table.merge(_build_hourly_profiles(scans_df), batch_id)
            seen_table.merge(scans_df.select("scan_id"), batch_id)

    pace.run(pace.read(spark, data_dir, "new_scans"), output, process_batch)
    return profile_table.read()
