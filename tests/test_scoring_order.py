"""Tests that scoring uses all cores, by running concurrently or repartitioning for timed runs."""

import threading
from types import SimpleNamespace

from seedsift.experiments.trials import Trial


def test_timed_scoring_repartitions_to_default_parallelism(spark):
    df = spark.range(500, numPartitions=1).selectExpr("id", "'test' AS split")
    predict_calls = []

    def predict(prepared_df):
        predict_calls.append((prepared_df.rdd.getNumPartitions(), prepared_df.count()))
        return prepared_df.selectExpr("0 AS predicted_index")

    bundle = SimpleNamespace(
        spec=SimpleNamespace(scaled=False),
        preprocessor=SimpleNamespace(model_input=lambda test_df, scaled: test_df),
        model=SimpleNamespace(predict=predict),
    )
    assert len(Trial(bundle, SimpleNamespace(rows=df), 1.0).scoring_timings(2)) == 2
    assert predict_calls == [(spark.sparkContext.defaultParallelism, 500)] * 3
