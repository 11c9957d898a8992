"""Fingerprint documents to find which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table of a text's paragraph digests. Its size is fixed
regardless of text length, and it decodes as long as the two versions differ in few paragraphs.
Otherwise the comparison is retried with larger tables. Uses only native Spark expressions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedsift.errors import DataError
from seedsift.llm import bloom_table
from seedsift.llm.bloom_table import let
from seedsift.runtime import (
    materialize,
    shuffle_partitions,
    materialize_as_parquet,
    union_all,
)

_MIN_GROWTH = 4
_MAX_ATTEMPTS = 32


def paragraph_digests(text: Column) -> Column:
    """Return the xxhash64 of each distinct trimmed, non-blank line. Null gives an empty array."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    paragraphs = F.array_remove(
        F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r"))), ""
    )
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def fingerprint(digests: Column) -> Column:
    """Return an order-independent fingerprint string for a text's paragraph digests."""
    return bloom_table.serialize_table(bloom_table.build_sketch(digests))


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compute ``removed``, ``added`` and ``likeness`` from two stored fingerprints alone.

    Returns null if either input is null, or if the difference is too large for the table to decode.
    """

    def compare(old_table: Column) -> Column:
        changes = bloom_table.peel(
            bloom_table.subtract(old_table, bloom_table.deserialize_table(new))
        )
        old_count = bloom_table.size(old_table)
        return let(
            changes,
            lambda diff: F.when(
                diff["complete"], _build_comparison_result(diff, old_count)
            ),
        )

    return let(bloom_table.deserialize_table(old), compare)


def compare_versions(
    df: DataFrame, old_col: str, version_cols: Mapping[str, str]
) -> DataFrame:
    """Compare the paragraph digests in ``old_col`` with those in other columns of each row.

    ``version_cols`` maps each output column, added or replaced, to the column of a new version.
    Each output holds the ``removed`` and ``added`` digests in ascending order, and ``likeness``:
    the Jaccard similarity of the paragraph sets, or 1 if both are empty. Null is treated as empty.

    Rows need no id, duplicates are allowed, and other columns are preserved. Rows are materialized
    and shuffled, so drop the text columns first.
    """
    indexed_df = df.select(
        F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")
    )
    rows_df = materialize_as_parquet(indexed_df, "versions")

    def get_digests(name: str) -> Column:
        return F.coalesce(F.col("row")[name], F.array().cast("array<bigint>"))

    new_versions = F.posexplode(
        F.array(*map(get_digests, version_cols.values()))
    ).alias("version", "new")
    diffs_df = _reconcile(
        rows_df.select("id", get_digests(old_col).alias("old"), new_versions)
    )

    def collect_digests(version: int, side: str) -> Column:
        version_digests = F.when(F.col("version") == version, F.col(side))
        return F.flatten(F.collect_list(version_digests)).alias(side)

    changes = [
        F.struct(collect_digests(i, "removed"), collect_digests(i, "added"))
        for i in range(len(version_cols))
    ]
    compared_df = rows_df.join(
        diffs_df.groupBy("id").agg(F.array(*changes).alias("changes")), "id"
    )
    row = F.col("row")
    for i, name in enumerate(version_cols):
        row = row.withField(
            name,
            _build_comparison_result(F.col("changes")[i], F.size(get_digests(old_col))),
        )
    return compared_df.select(row.alias("row")).select("row.*")


def _build_comparison_result(changes: Column, old_count: Column) -> Column:
    removed = F.sort_array(changes["removed"])
    added = F.sort_array(changes["added"])
    similarity = F.try_divide(old_count - F.size(removed), old_count + F.size(added))
    similarity = F.coalesce(similarity, F.lit(1.0)).alias("likeness")
    return F.struct(removed.alias("removed"), added.alias("added"), similarity)


def _reconcile(pairs_df: DataFrame) -> DataFrame:
    """Decode each pair into one or more rows of ``id``, ``version``, ``removed`` and ``added``."""
    decoded_dfs = []
    difference = bloom_table.subtract(
        *(bloom_table.build_sketch(F.col(side)) for side in ("old", "new"))
    )
    changes = bloom_table.peel(difference)
    for attempt in range(_MAX_ATTEMPTS):
        attempt_df = materialize(pairs_df.withColumn("changes", changes))
        decoded_dfs.append(
            attempt_df.filter("changes.complete").select("id", "version", "changes.*")
        )
        failed_df = attempt_df.filter("NOT changes.complete")
        if failed_df.isEmpty():
            return union_all(decoded_dfs)
        pairs_df = _retry_with_larger_table(failed_df, attempt)
    raise DataError("Paragraph digests must be distinct within each version")


def _retry_with_larger_table(failed_df: DataFrame, attempt: int) -> DataFrame:
    """Add capacity for a retry by hash-partitioning the digests into subtables with a new salt.

    Each subtable is a separate row, so a very long document is decoded by many tasks.
    """
    sized_df = failed_df.selectExpr(
        "id", "version", "size(old) AS olds", "concat(old, new) AS both"
    )
    tables = F.greatest(
        F.ceil(F.size("both") / bloom_table.CAPACITY), F.lit(_MIN_GROWTH)
    )
    sized_df = sized_df.withColumns({"tables": tables, "parent": F.array_min("both")})
    digests_df = sized_df.select("*", F.posexplode("both").alias("at", "digest")).drop(
        "both"
    )
    bucketed_df = digests_df.withColumn(
        "table", F.pmod(F.xxhash64(F.lit(attempt), "digest"), "tables")
    )
    keys = ["id", "version", "parent", "table"]
    is_old = F.col("at") < F.col("olds")
    # Decoding is expensive relative to the data size, so partitions must not be coalesced by size.
    repartitioned_df = bucketed_df.repartition(
        shuffle_partitions(failed_df.sparkSession), *keys
    )
    tables = repartitioned_df.groupBy(keys).agg(
        F.collect_list(F.when(is_old, F.col("digest"))).alias("old"),
        F.collect_list(F.when(~is_old, F.col("digest"))).alias("new"),
    )
    return tables.drop("parent", "table")
