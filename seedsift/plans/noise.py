"""Inject feature and label noise into the typed training measurements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seedsift.operators.cleaning import nullify_non_finite
from seedsift.operators.encoding import LabelEncoding
from seedsift.operators.noise import NOISE_GRID, Corruption, Noise, settings_array
from seedsift.schema import IS_TRAIN, LABEL, MEASURES, SEED
from seedsift.sources.tables import read_table

_ID_COLUMN = "measurement_id"


def _add_feature_noise(
    spark: SparkSession, data_dir: str, noise: Noise, seed: int
) -> DataFrame:
    measurements_df = nullify_non_finite(read_table(spark, data_dir, "measurements"))
    corruption = Corruption.fit(
        measurements_df.filter(IS_TRAIN), MEASURES, _ID_COLUMN, [noise], seed=seed
    )
    return corruption.apply(measurements_df, noise, where=IS_TRAIN)


def add_gaussian_noise(
    spark: SparkSession, data_dir: str, strength: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Add Gaussian noise to the training measures, scaled by each measure's spread."""
    return _add_feature_noise(spark, data_dir, Noise("gaussian", strength), seed)


def add_impulse_noise(
    spark: SparkSession, data_dir: str, strength: float = 0.03, seed: int = SEED
) -> DataFrame:
    """Replace random training values with an extreme low or high value for that measure."""
    return _add_feature_noise(spark, data_dir, Noise("impulse", strength), seed)


def add_missing_noise(
    spark: SparkSession, data_dir: str, strength: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Set random measure values in the training split to null."""
    return _add_feature_noise(spark, data_dir, Noise("missing", strength), seed)


def add_label_noise(
    spark: SparkSession, data_dir: str, strength: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Flip a random fraction of the training labels to other classes and flag those rows."""
    noise = Noise("label", strength)
    labels_df = read_table(spark, data_dir, "measurements").select(
        _ID_COLUMN, "split", LABEL
    )
    encoding = LabelEncoding.fit(labels_df.filter(IS_TRAIN))
    corruption = Corruption({}, _ID_COLUMN, encoding.class_count, seed)
    noisy_df = corruption.apply(encoding.encode(labels_df), noise, where=IS_TRAIN)
    return encoding.decode(noisy_df, "noisy_label").selectExpr(
        *labels_df.columns,
        f"coalesce(noisy_label, {LABEL}) AS noisy_label",
        f"coalesce(noisy_label <> {LABEL}, false) AS flipped",
    )


def build_noise_grid(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[Noise] = NOISE_GRID,
    seed: int = SEED,
) -> DataFrame:
    """Build a noisy copy of the labelled training rows per setting, for reuse across models."""
    measurements_df = nullify_non_finite(read_table(spark, data_dir, "measurements"))
    train_df = measurements_df.filter(f"{IS_TRAIN} AND {LABEL} IS NOT NULL").drop(
        "split"
    )
    encoding = LabelEncoding.fit(train_df)
    if not encoding.class_count:
        return train_df.selectExpr(f"inline({settings_array(settings)})", "*")
    corruption = Corruption.fit(
        train_df, MEASURES, _ID_COLUMN, settings, encoding.class_count, seed
    )
    return encoding.decode(
        corruption.grid(encoding.encode(train_df).drop(LABEL), settings)
    )
