"""Encode string class labels as integer indices, at any cardinality."""

from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedsift.errors import DataError
from seedsift.functions.sql import array, to_aliased_columns, quoted, with_sql_columns
from seedsift.operators.skew import join_skewed_groups
from seedsift.runtime import fits_broadcast, materialize
from seedsift.schema import LABEL

# monotonically_increasing_id uses this many low bits for the row, and the rest for the partition.
_ROW_BITS = 33
_ENTRY_BYTES = 48


@dataclass(frozen=True)
class LabelEncoding:
    """Maps training labels to zero-based indices, ordered by code point rather than frequency."""

    mapping: DataFrame
    class_count: int
    size_bytes: int

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Sort the distinct labels across partitions, and offset each partition's row numbers."""
        labels_df = train_df.select(LABEL).dropna().distinct().orderBy(LABEL)
        indexed_df = materialize(
            labels_df.selectExpr(LABEL, "monotonically_increasing_id() AS id")
        )
        indexed_df = with_sql_columns(indexed_df, {"part": f"int(id >> {_ROW_BITS})"})
        agg_exprs = {
            "labels": "count(*)",
            "bytes": f"sum(octet_length({LABEL}) + {_ENTRY_BYTES})",
        }
        partition_stats = (
            indexed_df.groupBy("part").agg(*to_aliased_columns(agg_exprs)).collect()
        )
        counts = {row.part: row.labels for row in partition_stats}
        ordered_counts = (
            counts.get(partition, 0) for partition in range(max(counts, default=0))
        )
        offsets = array(map(str, accumulate(ordered_counts, initial=0)))
        index_expr = f"int({offsets}[part] + id % {2**_ROW_BITS})"
        mapping_df = indexed_df.selectExpr(LABEL, f"{index_expr} AS class_index")
        return cls(
            mapping_df, sum(counts.values()), sum(row.bytes for row in partition_stats)
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``class_index``, which is null for missing and unseen labels."""
        return self._look_up(df, self.mapping, LABEL).select(*df.columns, "class_index")

    def decode(self, df: DataFrame, label_col: str = LABEL) -> DataFrame:
        """Replace ``class_index`` with the original label, in a column named by ``label_col``."""
        lookup_df = self.mapping.toDF(label_col, "class_index")
        return self._look_up(df, lookup_df, "class_index").drop("class_index")

    def _look_up(self, df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        """Left join the mapping: broadcast it if small, otherwise use a skew-aware shuffle join."""
        if fits_broadcast(df.sparkSession, self.size_bytes):
            return df.join(F.broadcast(lookup_df), join_key, "left")
        key_counts_df = df.groupBy(join_key).agg(F.count("*").alias("_rows"))
        lookup_with_counts_df = materialize(
            key_counts_df.join(lookup_df, join_key, "left")
        )
        return join_skewed_groups(
            df, lookup_with_counts_df, join_key, "_rows", quoted(df.columns[0]), "left"
        ).drop("_rows")


def with_label_status(encoded_df: DataFrame) -> DataFrame:
    """Add ``status``: whether a row's label is 'known', 'missing' or 'unseen' in training."""
    status_expr = f"""CASE WHEN class_index IS NOT NULL THEN 'known'
                      WHEN {LABEL} IS NULL THEN 'missing' ELSE 'unseen' END"""
    return with_sql_columns(encoded_df, {"status": status_expr})


def fail_on_unseen_labels(encoded_df: DataFrame) -> None:
    """Strict mode: raise if any label was not seen in training."""
    (label,) = (
        encoded_df.filter("class_index IS NULL").selectExpr(f"min({LABEL})").first()
    )
    if label is not None:
        raise DataError(f"The label {label!r} does not occur in the training rows")
