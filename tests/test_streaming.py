"""Tests that streaming output is unaffected by batch size, arrival order, crashes and restarts."""

import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from seedsift.sources.merge_table import MergeTable
from seedsift.streaming.results import stream_best_model
from tests.support import arrow_table

# (job name, source table, number of tables updated per micro-batch)
STREAMS = [
    ("stream_ingest_specimens", "specimens", 2),
    ("stream_gaussian_nb_fit", "measurements", 1),
    ("stream_score_scans", "new_scans", 1),
    ("stream_scan_profile", "new_scans", 2),
    ("stream_model_scores", "predictions", 3),
    ("stream_best_model", "model_results", 2),
]


def _deliver(data_dir, table: str, file_number: int, rows: list[dict]) -> None:
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), table_dir / ".draft")
    (table_dir / ".draft").rename(table_dir / f"delivery-{file_number}.parquet")


def _make_failing_merge(fail_after: int):
    original_merge, calls = MergeTable.merge, []

    def merge_and_crash(*args) -> None:
        calls.append(original_merge(*args))
        if len(calls) == fail_after:
            raise RuntimeError("a crash made up for the test")

    return merge_and_crash


def test_refits_replace_or_remove_best_model(spark, tmp_path):
    def ingest_and_get_best(
        record_id: int, model_key: str, day: int, accuracy: float | None
    ) -> list:
        record = {"record_id": record_id, "run_id": 1, "model_key": model_key}
        record |= {"engineered_features": True, "test_accuracy": accuracy}
        _deliver(
            tmp_path,
            "model_results",
            record_id,
            [record | {"written_at": datetime(2025, 1, day)}],
        )
        best_models_df = stream_best_model(spark, str(tmp_path), str(tmp_path / "out"))
        return best_models_df.select("model_key", "candidate_count").collect()

    assert ingest_and_get_best(1, "a", 2, 0.9) == [("a", 1)]
    assert ingest_and_get_best(2, "b", 2, 0.8) == [("a", 2)]
    assert ingest_and_get_best(3, "a", 3, None) == [("b", 1)]
    assert ingest_and_get_best(4, "a", 1, 1.0) == [("b", 1)]
    assert ingest_and_get_best(5, "b", 2, None) == []
