"""Convert a partition's features to NumPy matrices, one Arrow batch at a time."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seedsift.functions.sql import array, quoted
from seedsift.runtime import settle_worker, ship_package


def assemble_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the feature columns, which must be non-null, with a ``point`` array for NumPy."""
    ship_package(df.sparkSession)
    passthrough_cols = (quoted(name) for name in df.columns if name not in features)
    return df.selectExpr(*passthrough_cols, f"{array(map(quoted, features))} AS point")


def to_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(points, pa.ChunkedArray):
        points = points.combine_chunks()
    return points.flatten().to_numpy().reshape(len(points), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_bins(x: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    """Bin each value by the number of edges below it. Both inputs have one row per feature."""
    return np.array(
        [edges.searchsorted(values) for edges, values in zip(bin_edges, x)], np.int8
    )


def gather(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Like ``take``, but over twice as fast because it assumes the indices are in bounds."""
    return values.take(indices, axis, mode="wrap")


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct integer in an array with the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, starts)[1:], strict=True)


def warm_up_workers(spark: SparkSession) -> None:
    """Start the Python workers, so that the first timed job excludes their startup cost."""
    cores = spark.sparkContext.defaultParallelism
    warmup_df = spark.range(cores, numPartitions=cores).selectExpr("id", "0D AS x")
    map_points(
        assemble_points(warmup_df, ["x"]), "same", "array<double>", from_matrix
    ).count()


def map_points(
    df: DataFrame,
    output_col: str,
    data_type: str,
    func: Callable[[np.ndarray], pa.Array],
) -> DataFrame:
    """Replace ``point`` with a column computed by applying ``func`` to each batch's matrix."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for batch in filter(len, batches):
            result = func(to_matrix(batch["point"]))
            yield batch.append_column(output_col, result).drop_columns("point")

    return df.mapInArrow(
        map_batches, schema_with_field(df.drop("point"), output_col, data_type)
    )


def schema_with_field(df: DataFrame, name: str, data_type: str) -> str:
    """Return the schema of ``df`` as a DDL string, with one field appended."""
    fields = [*df.dtypes, (name, data_type)]
    return ", ".join(f"{quoted(column)} {dtype}" for column, dtype in fields)
