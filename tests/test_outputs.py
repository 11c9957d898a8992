"""Tests for job artifacts and for results with hand-computed expected values."""

import csv
import json
import math
from datetime import datetime

import pytest

from seedsift.errors import DataError
from seedsift.models.bundle import ModelBundle
from seedsift.models.registry import BOOSTING, FOREST, LOGISTIC
from seedsift.operators.features import FEATURES
from seedsift.plans import evaluation, naive_bayes, reports, training
from seedsift.plans.preparation import load_splits
from seedsift.schema import IS_VAL, MEASURES
from seedsift.streaming.scans import _combine_profiles
from tests.support import assert_same_rows, write_tables


def _read_confusion_matrix(path) -> dict[tuple[str, str], int]:
    header, *rows = csv.reader(path.read_text().splitlines())
    return {
        (row[0], name): int(n) for row in rows for name, n in zip(header[1:], row[1:])
    }


def _accuracy(matrix: dict[tuple[str, str], int]) -> float:
    correct = sum(n for (actual, predicted), n in matrix.items() if actual == predicted)
    return correct / sum(matrix.values())


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (evaluation.class_report, "class_reports"),
        (evaluation.confusion_counts, "confusion_matrices"),
    ],
)
def test_diagnostics_are_partitioned_by_model(spark, tiny_dir, tmp_path, job, table):
    partitions = {
        f"model_key={row.model_key}"
        for row in job(spark, tiny_dir, str(tmp_path)).collect()
    }
    assert {
        path.name for path in (tmp_path / table).glob("model_key=*")
    } == partitions and len(partitions) == 5


def test_reported_parameters_match_saved_model(spark, tiny_dir, tmp_path):
    params_df = naive_bayes.gaussian_nb_parameters(spark, tiny_dir, str(tmp_path))
    bundle = ModelBundle.load(spark, str(tmp_path / "measurement_model"))
    assert (
        bundle.model.to_frame(spark, bundle.classes).select(params_df.columns).collect()
        == params_df.collect()
    )


def test_rankings_handle_ties_nulls_and_out_of_order_refits(spark, tmp_path):
    def make_record(record_id, model_key, accuracy, seconds, hour=1):
        scores = {
            "train_accuracy": 1.0,
            "test_accuracy": accuracy,
            "train_seconds": seconds,
        }
        keys = {"run_id": 1, "model_key": model_key, "engineered_features": True}
        return (
            {"record_id": record_id, "written_at": datetime(2025, 3, 3, hour)}
            | keys
            | scores
        )

    records = [
        make_record(1, "refit", 0.5, 1.0, hour=2),
        make_record(2, "refit", 0.99, 9.0),
    ]
    records += [
        make_record(3, "b", 0.75, 2.0),
        make_record(4, "a", 0.75, 2.0),
        make_record(5, "nan", math.nan, None),
    ]
    data_dir = write_tables(tmp_path, model_results=records * 2, model_specs=[])
    ranked_df = reports.rank_models(spark, data_dir)[
        "model_key", "accuracy_gap", "accuracy_rank", "gap_rank"
    ]
    expected = [
        ("a", 0.25, 1, 2),
        ("b", 0.25, 2, 3),
        ("refit", 0.5, 3, 1),
        ("nan", None, 4, 4),
    ]
    assert_same_rows(ranked_df.collect(), expected)
    efficiency_df = reports.rank_model_efficiency(spark, data_dir).select(
        "model_key", "train_rank"
    )
    assert dict(efficiency_df.collect()) == {"refit": 1, "a": 2, "b": 3, "nan": 4}


def test_loss_curve_and_feature_importance_jobs(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(training, "LOGISTIC", LOGISTIC.tuned(epochs=4))
    monkeypatch.setattr(training, "BOOSTING", BOOSTING.tuned(epochs=4, depth=2))
    monkeypatch.setattr(training, "FOREST", FOREST.tuned(trees=8))
    curve_jobs = {
        LOGISTIC.key: training.logistic_loss_curve,
        BOOSTING.key: training.boosting_loss_curve,
    }
    for key, job in curve_jobs.items():
        curve = sorted(job(spark, tiny_dir).collect())
        assert [row[:2] for row in curve] == [(key, epoch) for epoch in range(1, 5)]
        assert 0 < curve[-1].train_loss < curve[0].train_loss < math.log(7)
        assert 0 < curve[-1].val_loss < curve[0].val_loss

    importances = training.tree_feature_importance(spark, tiny_dir).collect()
    for key in (FOREST.key, BOOSTING.key):
        model_rows = sorted(
            (row for row in importances if row.model_key == key),
            key=lambda r: (-r[2], r[1]),
        )
        assert [row.importance_rank for row in model_rows] == list(range(1, 21))
        assert {row.feature for row in model_rows} == set(FEATURES)
        assert sum(row.importance for row in model_rows) == pytest.approx(1)


def test_prepared_split_scan_prunes_partitions_and_columns(spark, tiny_dir, capsys):
    splits = load_splits(spark, tiny_dir, scaling=False)
    splits.rows.filter(IS_VAL).select("area").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "= val)]" in plan.partition("PartitionFilters")[2]
        and "struct<area:double>" in plan
    )


@pytest.fixture(scope="module")
def huge_dir(spark, tmp_path_factory) -> str:
    rows = [
        dict.fromkeys(MEASURES, float(n)) | {"area": area, "perimeter": float(n == 3)}
        for n, area in enumerate([1.0, 2.0, 3.0, 1e200])
    ]
    common_fields = {"split": "train", "class_label": "SIRA"}
    return write_tables(
        tmp_path_factory.mktemp("huge"),
        measurements=[
            row | common_fields | {"measurement_id": n} for n, row in enumerate(rows)
        ],
        specimens=[
            {name: str(row[name]) for name in row} | common_fields | {"row_id": n}
            for n, row in enumerate(rows)
        ],
    )


def test_naive_bayes_variance_overflow_error_includes_column_name(spark, huge_dir):
    with pytest.raises(DataError, match="variance of area "):
        naive_bayes.gaussian_nb_probabilities(spark, huge_dir)


def test_hourly_profiles_merge_without_overflow(spark):
    profiles_df = spark.sql(
        "SELECT explode(array(0D, 0D, 0D, 1e200D)) AS mean"
    ).selectExpr(
        *(
            "1 AS hour_start",
            "'area' AS measure",
            "1 AS scan_count",
            "0 AS missing_count",
        ),
        *("mean", "double(NULL) AS std", "mean AS min_value", "mean AS max_value"),
    )
    assert _combine_profiles(profiles_df).first()["std"] == pytest.approx(5e199)
