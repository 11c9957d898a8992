"""Derive features, fit preprocessing state on training rows, and apply it to every split."""

from pyspark.sql import DataFrame, SparkSession

from seedsift.operators.cleaning import nullify_non_finite
from seedsift.operators.encoding import (
    LabelEncoding,
    fail_on_unseen_labels,
    with_label_status,
)
from seedsift.operators.features import DERIVED_FEATURES, add_derived_features
from seedsift.operators.preprocessing import Preprocessor
from seedsift.operators.splits import PreparedSplits
from seedsift.runtime import resolve_output_dir
from seedsift.schema import IS_TRAIN, LABEL, MEASURES
from seedsift.sources import storage
from seedsift.sources.deliveries import read_specimens
from seedsift.sources.tables import read_table, write_table

_STATE_COLUMNS = ("fill_value", "lower_bound", "upper_bound", "mean", "scale")


def load_splits(
    spark: SparkSession, data_dir: str, scaling: bool = True
) -> PreparedSplits:
    """Read and prepare the raw splits. Models that use unscaled features don't need ``scaling``."""
    return PreparedSplits.from_raw(read_specimens(spark, data_dir), scaling)


def _prepare(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    engineered: bool,
    scaled: bool,
) -> DataFrame:
    output = resolve_output_dir(spark, output, "prepare")
    splits = load_splits(spark, data_dir, scaling=scaled)
    if not engineered:
        splits = splits.without_derived_features()
    splits.preprocessor.save(spark, output)
    encoding = {"classes": splits.classes, "absent_from_train": splits.absent_classes}
    storage.write_json(spark, f"{output}/classes.json", encoding, indent=2)
    return splits.preprocessor.transform(splits.rows, scaled)


def prepare_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    engineered: bool = True,
) -> DataFrame:
    """Build unscaled model input, and save the preprocessing state and label encoding.

    Deduplicates the training split, derives features, then imputes and clips every split using
    training statistics only, to avoid data leakage from the held-out rows.
    """
    return _prepare(spark, data_dir, output, engineered, scaled=False)


def prepare_scaled_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    engineered: bool = True,
) -> DataFrame:
    """Like ``prepare_features``, but standardised for the linear and nearest-neighbour models."""
    return _prepare(spark, data_dir, output, engineered, scaled=True)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive four geometric features from typed measures; nulls and zero divisors yield null."""
    measurements_df = nullify_non_finite(read_table(spark, data_dir, "measurements"))
    return add_derived_features(measurements_df).select(
        "measurement_id", "split", *DERIVED_FEATURES
    )


def fit_preprocessor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save each measure's fill value, clip bounds and scaling, using training rows only."""
    train_df = read_table(spark, data_dir, "measurements").filter(IS_TRAIN)
    preprocessor = Preprocessor.fit(train_df, MEASURES)
    preprocessor.save(spark, resolve_output_dir(spark, output, "prepare"))
    return preprocessor.to_frame(spark).select(
        "measure", "measure_order", *_STATE_COLUMNS
    )


def approx_fit_preprocessor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Like ``fit_preprocessor``, but use approximate quantiles for fewer scans of large inputs."""
    train_df = read_table(spark, data_dir, "measurements").filter(IS_TRAIN)
    preprocessor = Preprocessor.fit_approximately(train_df, MEASURES)
    preprocessor.save(spark, resolve_output_dir(spark, output, "prepare"))
    return preprocessor.to_frame(spark).select(
        "measure", "value_count", *_STATE_COLUMNS
    )


def impute_train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in every split with training medians, without clipping or scaling."""
    measurements_df = read_table(spark, data_dir, "measurements")
    imputer = Preprocessor.fit(
        measurements_df.filter(IS_TRAIN), MEASURES, clip=None, scaling=False
    )
    return imputer.transform(measurements_df)


def encode_labels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Index the training labels alphabetically, save the mapping, and apply it to every split.

    Labels missing from the training split are marked 'unseen'. With ``strict``, they fail the job.
    """
    labels_df = read_table(spark, data_dir, "measurements").select(
        "measurement_id", "split", LABEL
    )
    encoding = LabelEncoding.fit(labels_df.filter(IS_TRAIN))
    write_table(
        encoding.mapping, resolve_output_dir(spark, output, "prepare"), "label_mapping"
    )
    encoded_df = encoding.encode(labels_df)
    if strict:
        fail_on_unseen_labels(encoded_df)
    return with_label_status(encoded_df)
