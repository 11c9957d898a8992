"""Fit Gaussian naive Bayes on the typed measurements and expose its parameters and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seedsift.models.bundle import ModelBundle
from seedsift.models.gaussian_nb import GaussianNB, class_moments
from seedsift.models.registry import NAIVE_BAYES
from seedsift.operators.preprocessing import Preprocessor
from seedsift.runtime import local_frame, resolve_output_dir
from seedsift.schema import IS_TRAIN, LABEL, MEASURES
from seedsift.sources.tables import read_table

# Probabilities below this threshold lose precision to underflow and are reported as 0.
_MIN_PROBABILITY = 1e-300
_POSTERIOR_SCHEMA = """
    measurement_id bigint, candidate_class string, log_likelihood double, probability double,
    is_predicted boolean"""


def _fit(rows: DataFrame) -> ModelBundle:
    train_df = rows.filter(f"{IS_TRAIN} AND {LABEL} IS NOT NULL")
    imputer = Preprocessor.fit(train_df, MEASURES, clip=None, scaling=False)
    moments = class_moments(imputer.transform(train_df), MEASURES, [LABEL])
    classes, model = GaussianNB().fit_moments(moments, MEASURES)
    return ModelBundle(NAIVE_BAYES, model, imputer, classes)


def gaussian_nb_parameters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit on median-imputed measures, save the bundle, and return priors, means and variances."""
    bundle = _fit(read_table(spark, data_dir, "measurements"))
    bundle.save(
        spark, f"{resolve_output_dir(spark, output, 'train')}/measurement_model"
    )
    return bundle.model.to_frame(spark, bundle.classes).drop("value_count")


def gaussian_nb_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-likelihood and posterior probability for each held-out row and class."""
    measurements_df = read_table(spark, data_dir, "measurements")
    bundle = _fit(measurements_df)
    if not bundle.classes:
        return local_frame(spark, [], _POSTERIOR_SCHEMA)
    scored_df = bundle.model.score(
        bundle.preprocessor.transform(measurements_df.filter(f"NOT {IS_TRAIN}"))
    )
    return scored_df.select(
        "*", F.posexplode(F.lit(list(bundle.classes))).alias("place", "candidate_class")
    ).selectExpr(
        "measurement_id",
        "candidate_class",
        "log_likelihoods[place] AS log_likelihood",
        f"IF(probabilities[place] < {_MIN_PROBABILITY}, 0D, probabilities[place]) AS probability",
        "place = predicted_index AS is_predicted",
    )
