"""Tests for input files and stored tables. All file contents are synthetic."""

import pytest
from seedsift.plans.reports import (
    check_required_results,
    export_chart_tables,
    read_profile_files,
    upsert_model_results,
)
from seedsift.runtime import local_frame
from seedsift.schema import CSV_HEADER, SPLITS
from seedsift.sources import storage
from seedsift.sources.merge_table import MergeTable, latest_by
from tests.awkward_tables import BOM


def _write_split_files(data_dir, header=CSV_HEADER) -> str:
    for i, split in enumerate(SPLITS):
        lines = [
            header,
            [f"{i} cm", "?", *"1" * 14, " s3k3r"],
            ['"7,5"', *"2" * 15, "CALI"],
        ]
        text = BOM * i + "\r\n".join(map(",".join, lines))
        (data_dir / f"shapes_{split}.csv").write_bytes(
            text.replace(BOM * 2, "").encode()
        )
    return str(data_dir)


class TestMergeTable:
    SCHEMA = "key bigint, batch_id bigint"

    @pytest.fixture
    def table(self, spark, tmp_path) -> MergeTable:
        return MergeTable(spark, str(tmp_path), self.SCHEMA, combine=latest_by("key"))

    def _deliver(self, table: MergeTable, keys, batch_id: int) -> None:
        batch_df = local_frame(
            table.spark, ((key, batch_id) for key in keys), self.SCHEMA
        )
        table.merge(batch_df.coalesce(1), batch_id)

    def test_small_upserts_do_not_rewrite_large_table(self, table):
        self._deliver(table, range(20_000), 0)
        base_files = set(table.read().inputFiles())
        for batch_id in range(1, 7):
            self._deliver(table, [0, -batch_id], batch_id)
        merged_df = table.read()
        assert (
            base_files < set(merged_df.inputFiles())
            and len(merged_df.inputFiles()) <= 3
        )
        assert (
            merged_df.count() == 20_006
            and merged_df.filter("key = 0").first().batch_id == 6
        )
        assert not any(
            segment in file
            for segment in table.superseded_segments()
            for file in base_files
        )

    def test_replayed_batch_is_ignored(self, table):
        self._deliver(table, [1], 0)
        self._deliver(table, [2], 0)
        assert table.read().collect() == [(1, 0)]

    def test_failed_merge_leaves_table_unchanged(self, table, monkeypatch):
        self._deliver(table, [1, 2], 0)
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(storage, "write_json", lambda *args: 1 / 0)
            self._deliver(table, [2, 3], 1)
        assert sorted(table.read().collect()) == [(1, 0), (2, 0)]
        self._deliver(table, [2, 3], 1)
        assert sorted(table.read().collect()) == [(1, 0), (2, 1), (3, 1)]
