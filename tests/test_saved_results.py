"""Tests for saved results, using synthetic, deliberately malformed files and hand-computed values."""

import pytest

from seedsift.errors import DataError
from seedsift.plans import reports, saved_results
from seedsift.sources.tables import read_table
from tests.support import assert_same_rows

FILES = {
    "model_comparison.csv": """\
test_accuracy,model,model_key,train_accuracy,engineered_features,accuracy_gap
0.1,"Nearest, ""k"" of them",knn,1.0,TRUE,0.9
0.75,Nearest,knn,1.0,true,0.2
n/a,Forest,forest,0.9,True,0.1
0.9,Bayes,bayes,0.9,yes,0
0.9,Short,short""",
    "robustness.csv": "model_key,strength,accuracy_drop\nknn,0.1,0.02",
    "loss_history.csv": "val_loss,epoch,model_key,train_loss\n0.7,01,linear,0.5",
    "confusion_knn.csv": ",A,B,C\nA,2,1,0\nB,0,1,0\nC,0,0,0",
}


def _write_run_folder(run_dir, files) -> str:
    (run_dir / "results").mkdir(parents=True)
    for name, content in files.items():
        (run_dir / "results" / name).write_text(content)
    return str(run_dir)


def test_chart_folders_returns_points_and_reports_invalid_inputs(spark, tmp_path):
    run_dir = _write_run_folder(tmp_path / "run", FILES)
    output_dir = tmp_path / "out"
    saved_results.chart_folders(spark, [run_dir, run_dir], str(output_dir))
    points_df = saved_results.chart_folders(
        spark, [f"{run_dir}/results"], str(output_dir)
    )
    assert_same_rows(
        points_df.filter("chart <> 'confusion'").collect(),
        [
            (1, "accuracy", "knn", "test_accuracy", None, 1.0, 0.75),
            (1, "accuracy", "forest", "test_accuracy", None, 2.0, None),
            (1, "overfitting", "knn", "accuracy_gap", None, 1.0, 0.2),
            (1, "overfitting", "forest", "accuracy_gap", None, 2.0, 0.1),
            (1, "loss", "linear", "train_loss", None, 1.0, 0.5),
            (1, "loss", "linear", "val_loss", None, 1.0, 0.7),
        ],
    )
    assert points_df.filter("chart = 'confusion'").count() == 9
    assert set(spark.read.parquet(str(output_dir / "unusable_results")).collect()) == {
        (1, "feature_ablation.csv", "absent"),
        (1, "robustness.csv", "missing_key_column"),
    }
    assert set(spark.read.parquet(str(output_dir / "refused_results")).collect()) == {
        (1, "model_comparison.csv", 5, "bad_key"),
        (1, "model_comparison.csv", 6, "field_count"),
        (1, "robustness.csv", None, "missing_key_column"),
    }


def test_reconciliation_detects_accuracy_gap_mismatch(spark, tmp_path):
    reconciled_df = saved_results.reconcile_saved_results(
        spark, "", runs={7: _write_run_folder(tmp_path, FILES)}
    )
    assert reconciled_df.count() == 20
    assert set(reconciled_df.filter("status <> 'unchecked'").collect()) == {
        (7, "knn", True, "confusion", "test_accuracy", 0.75, 0.75, "agrees"),
        (7, "knn", True, "comparison", "accuracy_gap", 0.2, 0.25, "differs"),
    }


def test_collect_runs_resolves_columns_by_name_and_rejects_malformed_files(
    spark, tmp_path
):
    run_dir = _write_run_folder(
        tmp_path / "good", {"loss_history.csv": FILES["loss_history.csv"]}
    )
    record = read_table(
        spark, reports.collect_runs(spark, {1: run_dir}, run_dir), "loss_records"
    ).first()
    assert (record.epoch, record.train_loss, record.val_loss) == (1, 0.5, 0.7)
    with pytest.raises(DataError, match="Cannot read .*csv of run 2"):
        reports.collect_runs(
            spark, {2: _write_run_folder(tmp_path / "bad", FILES)}, run_dir
        )
