"""Store a corpus as a flat array of token ids, with Elias-Fano encoded document boundaries.

The array is split into blocks, one per row of a Parquet table, so that Spark commits them safely
on any file system. ``ids`` holds little-endian integers of ``id_bytes`` each. ``boundaries``
encodes each document's start offset in the block, plus the final end offset. ``doc_ids`` encodes
the document ids relative to ``first_doc_id``; documents with a null id come first and are not
listed. ``start`` is the block's token offset within its ``shard``.

``manifest.json`` records the table name and each shard's global token offset. It is written last
and atomically, so readers never see a partial export.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seedsift.llm import tokens
from seedsift.llm.elias_fano import EliasFano
from seedsift.llm.encoder import TextEncoder, shared_encoder
from seedsift.runtime import local_frame, ship_package
from seedsift.sources import storage

BLOCK_TEXT_BYTES = 2 * 2**20
BLOCK_SCHEMA = """shard int, start bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint,
    id_bytes int, doc_ids binary, boundaries binary, ids binary"""
MANIFEST_FILE = "manifest.json"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"

# Each row is a large block, so the Parquet writer must check its buffer size every few rows.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 2,
    "parquet.enable.dictionary": False,
    "parquet.statistics.truncate.length": 64,
}


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the token ids sorted by ``doc_id``.

    A null or empty text encodes to just ``end_id``. Null ids sort first. Rows with duplicate ids
    are all written, ordered by text hash. Other columns are ignored. Each block holds whole
    documents totalling about ``block_text_bytes``. A rerun supersedes the previous export without
    deleting its files.
    """
    spark = documents.sparkSession
    ship_package(spark)
    # Salt with the input partition id so that heavily duplicated rows can span multiple shards.
    keyed_df = documents.select(
        F.col("doc_id").cast("bigint"),
        tokens.sanitize_text().alias("text"),
        F.spark_partition_id().alias("origin"),
    ).withColumn("text_hash", F.xxhash64("text"))
    sort_keys = ["doc_id", "text_hash", "origin"]
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    get_encoder = partial(
        shared_encoder, storage.read_text(spark, tokenizer_file), end_id
    )
    pack_partition = partial(
        _pack_blocks, get_encoder, block_text_bytes, _arrow_schema(BLOCK_SCHEMA)
    )
    table = f"blocks-{uuid.uuid4().hex}"
    sorted_df.mapInArrow(pack_partition, BLOCK_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{folder}/{table}")

    shard_sizes = sorted(
        _read_blocks(spark, folder, table).groupBy("shard").sum("n_tokens").collect()
    )
    offsets = accumulate((size for _, size in shard_sizes), initial=0)
    shard_offsets = [
        (shard, offset) for (shard, _), offset in zip(shard_sizes, offsets)
    ]
    storage.write_json(
        spark, f"{folder}/{MANIFEST_FILE}", {"table": table, "shards": shard_offsets}
    )


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: Sequence[int] | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optional ``ids``.

    ``start`` is the document's global token offset. The checksum covers its token ids as 32-bit
    little-endian integers. Pass a small list of ``doc_ids`` to read only their blocks and decode
    only their boundaries.
    """
    manifest = storage.read_json(spark, f"{folder}/{MANIFEST_FILE}")
    blocks_df = _read_blocks(spark, folder, manifest["table"])
    if doc_ids is not None:
        first_id = F.col("first_doc_id")
        last_id = F.col("last_doc_id")
        requested_ids = F.lit(list(doc_ids)).cast("array<bigint>")
        blocks_df = blocks_df.where(
            (first_id <= max(doc_ids, default=0)) & (last_id >= min(doc_ids, default=0))
        )
        blocks_df = blocks_df.where(
            F.exists(requested_ids, lambda doc_id: doc_id.between(first_id, last_id))
        )
    # Small enough to broadcast: one row per writer task.
    shards_df = F.broadcast(
        local_frame(spark, manifest["shards"], "shard int, shard_start bigint")
    )
    offset_blocks_df = blocks_df.join(shards_df, "shard").withColumn(
        "start", F.expr("shard_start + start")
    )
    ship_package(spark)
    schema = DOCUMENT_SCHEMA + (", ids array<int>" if with_ids else "")
    return offset_blocks_df.mapInArrow(
        partial(_unpack_blocks, doc_ids, with_ids), schema
    )


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _read_blocks(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/{table}")


def _pack_blocks(
    get_encoder: Callable[[], TextEncoder],
    block_text_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder, token_offset = get_encoder(), 0
    for batch in batches:
        for row_slice in tokens.iter_slices(batch["text"], block_text_bytes):
            token_ids, offsets = encoder.encode(batch["text"][row_slice])
            doc_ids = batch["doc_id"][row_slice].drop_null().to_numpy()
            block = {
                "shard": TaskContext.get().partitionId(),
                "start": token_offset,
                "n_tokens": len(token_ids),
                "first_doc_id": doc_ids[0] if len(doc_ids) else None,
                "last_doc_id": doc_ids[-1] if len(doc_ids) else None,
                "id_bytes": token_ids.itemsize,
                "doc_ids": EliasFano.encode(
                    (doc_ids - doc_ids[:1]).view(np.uint64)
                ).to_bytes(),
                "boundaries": EliasFano.encode(offsets).to_bytes(),
                "ids": token_ids.tobytes(),
            }
            token_offset += block["n_tokens"]
            yield pa.RecordBatch.from_pylist([block], schema)
            pa.default_memory_pool().release_unused()


def _unpack_blocks(
    wanted: Sequence[int] | None, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            (block,) = batch.slice(row_index, 1).to_pylist()
            boundaries = EliasFano.from_bytes(block["boundaries"])
            relative_ids = (
                EliasFano.from_bytes(block["doc_ids"]).select().view(np.int64)
            )
            non_null_ids = relative_ids + (block["first_doc_id"] or 0)
            null_count = boundaries.count - 1 - len(non_null_ids)
            doc_ids = pa.concat_arrays(
                [pa.nulls(null_count, pa.int64()), pa.array(non_null_ids)]
            )
            if wanted is None:
                yield _build_document_batch(
                    block, doc_ids, boundaries.select(), with_ids
                )
                continue
            for index in (
                null_count + np.flatnonzero(np.isin(non_null_ids, wanted))
            ).tolist():
                yield _build_document_batch(
                    block,
                    doc_ids[index : index + 1],
                    boundaries.select(index, index + 2),
                    with_ids,
                )


def _build_document_batch(
    block: dict, doc_ids: pa.Array, offsets: np.ndarray, with_ids: bool
) -> pa.RecordBatch:
    offsets = offsets.astype(np.int64)
    token_ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}")[
        offsets[0] : offsets[-1]
    ]
    token_ids = token_ids.astype("<i4")
    columns = {
        "doc_id": doc_ids,
        "start": block["start"] + offsets[:-1],
        "n_tokens": np.diff(offsets),
        "ids_crc32": list(map(crc32, np.split(token_ids, offsets[1:-1] - offsets[0]))),
    }
    if with_ids:
        columns["ids"] = tokens.to_list_array(token_ids, columns["n_tokens"])
    return pa.record_batch(columns)
