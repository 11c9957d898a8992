"""Spark session utilities for all jobs: shared directories, checkpoints and size limits."""

import atexit
import gc
import io
import os
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, reduce
from pathlib import Path
from weakref import WeakKeyDictionary, WeakSet

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seedsift.errors import DataError
from seedsift.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.seedsift.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
CONCURRENT_JOBS = 8
_SCRATCH_BYTES = 24 * 2**20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.RLock()
_shared_folders = WeakKeyDictionary()
_contexts_with_package = WeakSet()


def session_builder(app_name: str = "seedsift") -> SparkSession.Builder:
    """Return a session builder with the settings that the jobs are tuned for."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Also sets it as the checkpoint directory. The setting is optional only in local mode, which
    falls back to a temporary directory that is removed when the process exits.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        shared_dir = shared_dir or _shared_folders.get(sc) or sc.getCheckpointDir()
        if shared_dir is None:
            if not _is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="seedsift-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if _shared_folders.get(sc) != shared_dir:
            sc.setCheckpointDir(shared_dir)
            _shared_folders[sc] = shared_dir
    return shared_dir


def resolve_output_dir(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``output`` if provided, otherwise a unique path under the shared directory."""
    return output or f"{get_shared_dir(spark)}/{job}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table is compact and supports column pruning in later scans.
    """
    path = resolve_output_dir(df.sparkSession, None, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable per-query shuffle cleanup, so repeated queries don't accumulate files."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks without installing it on the executors."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    with _setup_lock:
        # A non-directory package was loaded from an archive that spark-submit already distributed.
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        if _is_local(spark):
            paths = (str(package_dir.parent), sc.environment.get("PYTHONPATH"))
            sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
        else:
            archive_path = f"{get_shared_dir(spark)}/seedsift-{uuid.uuid4().hex}.zip"
            storage.write_bytes(spark, archive_path, _zip_package(package_dir))
            sc.addPyFile(archive_path)
        _contexts_with_package.add(sc)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()


@cache
def settle_worker() -> None:
    """Initialise a Python worker once to reduce the overhead of many short tasks.

    Freezing loaded objects excludes them from the garbage collection after each task, since
    traversing the modules takes about as long as a short task. Allocating and freeing a large
    buffer makes the C allocator reuse that much memory instead of mapping new pages per array.
    """
    gc.collect()
    gc.freeze()
    bytes(_SCRATCH_BYTES)


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``df`` is within the threshold, otherwise a sort-merge join."""
    can_broadcast = fits_broadcast(df.sparkSession, size_bytes)
    return F.broadcast(df) if can_broadcast else df.hint("merge")


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``DataError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise DataError(f"Expected at most {limit} {description}, found more")
    return rows


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, which the planner can size and broadcast."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def run_in_parallel[T, R](
    spark: SparkSession, work: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run Spark jobs for independent items concurrently and return the results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]
