"""A Parquet table that merges batches atomically and stays readable during writes.

Each batch is written as a new segment and then published by a versioned commit file that lists
the active segments. An interrupted merge commits nothing. Segments of similar size are
compacted, so the segment count grows logarithmically and a merge costs roughly the size of its
batch instead of a full table rewrite. Concurrent writers are not supported.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seedsift.sources import storage

# Ranges of consecutive IDs share a bucket, so a batch of recent IDs touches few buckets.
IDS_PER_RUN = 2**20
BUCKETS = 4096


def latest_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a combine function that keeps the row with the highest ``batch_id`` per key."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        value_struct = F.struct(*(name for name in df.columns if name not in keys))
        latest_df = df.groupBy(*keys).agg(
            F.max_by(value_struct, "batch_id").alias("latest")
        )
        return latest_df.select(*keys, "latest.*").select(df.columns)

    return get_latest_records


class _Commit(NamedTuple):
    version: int
    batch_id: int
    segments: dict[str, int]


@dataclass(frozen=True)
class MergeTable:
    """A segmented Parquet table with incremental merges.

    ``combine`` reduces rows from multiple batches to one row per key, preserving the schema.
    Without it, batches are appended. ``bucket_by`` names an integer key column used to partition
    each segment into bucket directories.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    combine: Callable[[DataFrame], DataFrame] | None = None
    bucket_by: str | None = None

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, which is empty before the first merge."""
        return self._read(list(self._last_commit().segments))

    def read_for(self, batch_df: DataFrame) -> DataFrame:
        """Read only the buckets that the rows of ``batch_df`` map to."""
        buckets = [
            bucket for (bucket,) in batch_df.select(self._bucket()).distinct().collect()
        ]
        return self._read(list(self._last_commit().segments), buckets)

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch that contains at most one row per key.

        A ``batch_id`` at or below the last committed one is treated as a replay and skipped.
        """
        last_commit = self._last_commit()
        if batch_id is not None and batch_id <= last_commit.batch_id:
            return
        segments = self._fold(last_commit.segments, self._write(batch_df))
        last_batch_id = last_commit.batch_id if batch_id is None else batch_id
        commit = _Commit(last_commit.version + 1, last_batch_id, segments)
        storage.write_json(
            self.spark, self._commit_path(commit.version), commit._asdict()
        )

    def superseded_segments(self) -> list[str]:
        """List segment paths not in the latest commit, for a retention policy to expire."""
        active_segments = self._last_commit().segments
        names = storage.list_names(self.spark, f"{self.path}/segments")
        return [
            self._segment_path(name) for name in names if name not in active_segments
        ]

    def _fold(
        self, existing_segments: dict[str, int], new_segment: dict[str, int]
    ) -> dict[str, int]:
        """Compact the new segment with the most recent segments of similar or smaller size."""
        retained = dict(existing_segments)
        to_compact = dict(new_segment)
        for name, size in reversed(existing_segments.items()):
            if size > 2 * sum(to_compact.values()):
                break
            to_compact[name] = retained.pop(name)
        return retained | (
            self._write(self._read(list(to_compact)))
            if len(to_compact) > 1
            else new_segment
        )

    def _last_commit(self) -> _Commit:
        """Binary search for the latest commit. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._commit_path(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        if version == 0:
            return _Commit(version, batch_id=-1, segments={})
        return _Commit(**storage.read_json(self.spark, self._commit_path(version)))

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _segment_path(self, name: str) -> str:
        return f"{self.path}/segments/{name}"

    def _bucket(self) -> Column:
        return F.expr(
            f"int(pmod(nvl({self.bucket_by}, 0) DIV {IDS_PER_RUN}, {BUCKETS}))"
        )

    def _read(self, segments: list[str], buckets: list[int] | None = None) -> DataFrame:
        paths = list(map(self._segment_path, segments))
        if buckets is not None:
            bucket_dirs = {f"bucket={bucket}" for bucket in buckets}
            listings = ((path, storage.list_names(self.spark, path)) for path in paths)
            paths = [
                f"{path}/{name}"
                for path, names in listings
                for name in names
                if name in bucket_dirs
            ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return self.combine(df) if self.combine and len(segments) > 1 else df

    def _write(self, df: DataFrame) -> dict[str, int]:
        """Write a new segment and return its name mapped to its size in bytes."""
        name = uuid.uuid4().hex
        writer = df.write
        if self.bucket_by:
            bucketed_df = df.withColumn("bucket", self._bucket()).hint(
                "rebalance", "bucket"
            )
            writer = bucketed_df.write.partitionBy("bucket")
        writer.parquet(self._segment_path(name))
        return {name: storage.size_bytes(self.spark, self._segment_path(name))}
