"""Run exact and approximate k-nearest-neighbour search, classify rows, and tune k."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seedsift.functions.sql import array
from seedsift.models.knn import APPROXIMATE_REACH, predict_from_neighbors
from seedsift.models.registry import KNN
from seedsift.operators import metrics
from seedsift.operators.neighbors import NeighborIndex, vote_weight
from seedsift.operators.points import assemble_points
from seedsift.operators.preprocessing import Preprocessor
from seedsift.plans.training import fit_trials
from seedsift.runtime import local_frame
from seedsift.schema import IS_TEST, IS_TRAIN, IS_VAL, LABEL, MEASURES
from seedsift.sources.tables import read_table

_ID_COLUMN = "measurement_id"


def knn_neighbors(
    spark: SparkSession, data_dir: str, neighbor_count: int = 7, reach: float = 1.0
) -> DataFrame:
    """Return each test row's nearest labelled training rows and their normalised vote weights.

    Measures are imputed with the training medians and standardised, without clipping.
    """
    measurements_df = read_table(spark, data_dir, "measurements")
    is_candidate = f"{IS_TRAIN} AND {LABEL} IS NOT NULL"
    preprocessor = Preprocessor.fit(
        measurements_df.filter(is_candidate), MEASURES, clip=None
    )
    scaled_df = preprocessor.model_input(measurements_df, scaled=True)
    index = NeighborIndex.build(
        scaled_df.filter(is_candidate), MEASURES, _ID_COLUMN, LABEL, neighbor_count
    )
    queries_df = assemble_points(
        scaled_df.filter(IS_TEST).select(_ID_COLUMN, *MEASURES), MEASURES
    )
    total_weight_expr = (
        f"aggregate(neighbors, 0D, (sum, n) -> sum + {vote_weight('n')})"
    )
    return (
        index.search(queries_df, _ID_COLUMN, reach)
        .selectExpr("*", f"{total_weight_expr} AS total")
        .selectExpr("*", "posexplode(neighbors) AS (place, neighbor)")
        .selectExpr(
            _ID_COLUMN,
            "place + 1 AS neighbor_rank",
            "neighbor.id AS neighbor_id",
            "neighbor.label AS neighbor_label",
            "neighbor.distance AS distance",
            f"{vote_weight('neighbor')} / total AS vote_share",
        )
    )


def approx_knn_neighbors(
    spark: SparkSession, data_dir: str, reach: float = APPROXIMATE_REACH
) -> DataFrame:
    """Like ``knn_neighbors``, but search far fewer regions at the cost of slightly lower recall."""
    return knn_neighbors(spark, data_dir, reach=reach).drop(
        "neighbor_label", "vote_share"
    )


def approx_knn_classify(
    spark: SparkSession, data_dir: str, reach: float = APPROXIMATE_REACH
) -> DataFrame:
    """Classify the held-out rows using approximate k-NN with k=7."""
    trials = fit_trials(spark, data_dir, KNN.tuned(reach=reach))
    if not trials:
        schema = f"row_id bigint, split string, {LABEL} string, predicted_label string"
        return local_frame(spark, [], schema)
    return trials[0].classify(f"NOT {IS_TRAIN}").drop("probabilities")


def compare_neighbor_counts(
    spark: SparkSession,
    data_dir: str,
    counts: Sequence[int] = (1, 3, 5, 7, 9, 11, 13, 15),
) -> DataFrame:
    """Evaluate each k in ``counts`` on the validation split and flag the best.

    A single search with the largest k is reused for all values. The test split is not evaluated.
    """
    scores = []
    for trial in fit_trials(spark, data_dir, KNN.tuned(neighbor_count=max(counts))):
        bundle = trial.bundle
        val_df = bundle.preprocessor.model_input(
            trial.splits.rows.filter(IS_VAL), scaled=True
        )
        top_k_df = (
            bundle.model.neighbors(val_df)
            .selectExpr("*", f"explode({array(map(str, counts))}) AS k")
            .selectExpr(
                "k", f"{LABEL} AS true_label", "slice(neighbors, 1, k) AS neighbors"
            )
        )
        confusion_df = metrics.count_confusion_pairs(
            bundle.decode(predict_from_neighbors(top_k_df, len(bundle.classes))), ["k"]
        )
        scores = metrics.score(confusion_df, ["k"])[
            "k", "row_count", "accuracy", "macro_f1"
        ].collect()
    best_row = max(scores, key=lambda row: (row.accuracy, -row.k), default=None)
    schema = "k int, val_rows bigint, val_accuracy double, val_macro_f1 double, selected boolean"
    return local_frame(spark, ((*row, row is best_row) for row in scores), schema)
