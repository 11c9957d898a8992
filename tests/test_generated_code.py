"""Check that code generated for per-row expressions stays below the JVM's JIT method size limit."""

import re

import numpy as np
import pytest

from seedsift.models.logistic import LogisticModel
from seedsift.operators.features import FEATURES
from seedsift.runtime import materialize_as_parquet

JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = (f"double(id) AS {name}" for name in FEATURES)
    return materialize_as_parquet(
        spark.range(1).selectExpr("id AS row_id", *feature_exprs, "0 AS class_index"),
        "rows",
    )


@pytest.fixture
def largest_method(capsys):
    def get_max_method_size(df) -> int:
        df.explain("codegen")
        return max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
        )

    return get_max_method_size


def test_logistic_scoring_stays_below_jit_limit(rows, largest_method):
    model = LogisticModel(
        FEATURES, np.random.default_rng(0).normal(size=(7, 21)), np.zeros(7)
    )
    assert largest_method(model.predict(rows)) < JIT_METHOD_SIZE_LIMIT
