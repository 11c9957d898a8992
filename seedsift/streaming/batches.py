"""Run a stream in micro-batches and deduplicate rows across batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seedsift.sources.merge_table import MergeTable
from seedsift.sources.tables import stream_table


@dataclass(frozen=True)
class StreamConfig:
    """Micro-batch size and trigger settings for a stream.

    With an ``interval`` such as '1 minute', the stream polls for new files until it is stopped.
    Without one, it processes the available files and terminates.
    """

    batch_bytes: int = 256 * 2**30
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        return stream_table(spark, data_dir, table_name, self.batch_bytes)

    def run(
        self,
        stream_df: DataFrame,
        output: str,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``process_batch`` on each micro-batch, checkpointing under ``output``.

        After an interruption, the last batch is replayed with the same batch ID and rows.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(mode)
            .option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
            .awaitTermination()
        )


AVAILABLE_NOW = StreamConfig()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across steps and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def deduplicate_batch(batch_df: DataFrame, seen_table: MergeTable) -> DataFrame:
    """Return the distinct rows whose ID is not in ``seen_table``, which is bucketed by that ID.

    Duplicates may arrive arbitrarily late, so a watermark could never safely evict state. The IDs
    are stored in Parquet instead, and only the buckets that the batch touches are read.
    """
    seen_ids_df = seen_table.read_for(batch_df).select(seen_table.bucket_by)
    return batch_df.distinct().join(seen_ids_df, seen_table.bucket_by, "left_anti")
