"""Corpus table schemas and shared operator helpers for row keys, folds and label sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from seedsift.functions.draws import uniform
from seedsift.functions.sql import quoted
from seedsift.runtime import fits_broadcast, materialize
from seedsift.schema import SEED
from seedsift.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Estimated size of one row key in a join's hash table.
KEY_BYTES = 128


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def in_fold(fold: int, folds: int) -> Column:
    """Check whether a document is in a fold, using the CRC-32 of its id. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Return ``doc_id`` and ``label`` for up to ``max_rows`` labeled documents, sampled by id hash.

    Null ids and values other than 0 and 1 are ignored. Labels are deduplicated, and documents with
    conflicting labels are dropped. The row limit makes the result safe to broadcast.
    """
    valid_df = labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
    random_value = F.expr(uniform("doc_id", SEED, "labels"))
    # Downsample to about twice the limit first to keep the shuffle and the final merge small.
    (labeled_count,) = valid_df.agg(F.approx_count_distinct("doc_id")).first()
    sample_by_doc = valid_df.filter(
        random_value * labeled_count < 2 * max_rows + 100
    ).groupBy("doc_id")
    label_bounds = sample_by_doc.agg(
        F.min(label_col).alias("label"), F.max(label_col).alias("most")
    )
    return (
        label_bounds.filter("label = most")
        .orderBy(random_value, "doc_id")
        .limit(max_rows)
        .drop("most")
    )


def row_key(documents: DataFrame) -> Column:
    """Build a compact join key from a row's id and a hash of all its columns.

    Ids may be null or duplicated, so results are joined back to their rows on this key. It is never
    null, and only rows that are equal in every column share it.
    """
    hash_inputs = []
    for field in documents.schema:
        is_hashable = (
            isinstance(field.dataType, AtomicType) and field.dataType != VariantType()
        )
        column = F.col(quoted(field.name))
        hash_inputs += [
            column.isNull(),
            column if is_hashable else column.cast("string"),
        ]
    return F.struct(F.col("doc_id"), F.xxhash64(*hash_inputs).alias("row_hash"))


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return ``row_key`` and a ``row`` struct that nests all columns to avoid name collisions."""
    return documents.select(
        row_key(documents).alias("row_key"), F.struct("*").alias("row")
    )


def join_rows_by_key(
    documents: DataFrame, selected_df: DataFrame, few: bool = False
) -> DataFrame:
    """Join ``selected_df`` to the documents on ``row_key``, adding each as a ``row`` struct.

    Documents are deduplicated before the shuffle, so each selected row has exactly one match. Set
    ``few`` for small selections: if the keys fit in a broadcast, a semi join filters out the other
    documents before that shuffle.
    """
    keyed_df = to_keyed_rows(documents)
    if few:
        selected_df = materialize(selected_df)
        if fits_broadcast(selected_df.sparkSession, selected_df.count() * KEY_BYTES):
            keyed_df = keyed_df.join(
                F.broadcast(selected_df.select("row_key")), "row_key", "left_semi"
            )
    row_num = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return (
        keyed_df.withColumn("copy", row_num)
        .filter("copy = 1")
        .drop("copy")
        .join(selected_df, "row_key")
    )
