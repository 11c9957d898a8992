import time
import zipfile
from pathlib import Path

import pytest

from seedsift import runtime
from seedsift.errors import DataError


@pytest.fixture
def as_cluster(monkeypatch):
    """Simulate a new Spark session running on a cluster."""
    monkeypatch.setattr(runtime, "_is_local", lambda spark: False)
    monkeypatch.setattr(runtime, "_shared_folders", {})
    monkeypatch.setattr(runtime, "_contexts_with_package", set())


def test_cluster_requires_configured_shared_dir(spark, as_cluster, monkeypatch):
    monkeypatch.setattr(runtime, "CHECKPOINT_SETTING", "spark.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.unset.dir"):
        runtime.get_shared_dir(spark)


def test_package_is_shipped_to_cluster_once_via_shared_dir(
    spark, as_cluster, monkeypatch
):
    py_files = []
    monkeypatch.setattr(spark.sparkContext, "addPyFile", py_files.append)
    runtime.ship_package(spark)
    runtime.ship_package(spark)
    (archive,) = py_files
    assert archive.startswith(spark.conf.get(runtime.CHECKPOINT_SETTING))
    assert "seedsift/models/forest.py" in zipfile.ZipFile(archive).namelist()


def test_checkpoints_are_written_to_shared_dir(spark):
    checkpoint_dir = Path(spark.conf.get(runtime.CHECKPOINT_SETTING))
    before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = runtime.materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - before and checkpointed_df.count() == 5


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(runtime.collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(DataError, match="at most 2 numbers"):
        runtime.collect_at_most(spark.range(3), 2, "numbers")


def test_releasing_shuffles_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    def run_shuffle() -> None:
        spark.range(100).repartition(3).write.format("noop").mode("append").save()

    before = list_shuffle_files()
    with runtime.releasing_shuffles(spark):
        run_shuffle()
    deadline = time.monotonic() + 5
    while list_shuffle_files() - before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - before
    run_shuffle()
    assert list_shuffle_files() - before
