"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    location = _get_hadoop_class(spark, "Path")(path)
    fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
    # Skip local checksum files: a file and its checksum cannot be renamed atomically.
    return (fs.getRawFileSystem() if _is_local(fs) else fs), location


def _is_local(fs) -> bool:
    return fs.getUri().getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    fs, location = _get_filesystem_and_path(spark, path)
    return fs.exists(location)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, location = _get_filesystem_and_path(spark, folder)
    entries = fs.listStatus(location) if fs.exists(location) else ()
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith((".", "_")))


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory, in bytes."""
    fs, location = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(location).getLength()


def modified_at(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or directory in epoch milliseconds."""
    fs, location = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(location).getModificationTime()


def read_text(spark: SparkSession, path: str) -> str:
    fs, location = _get_filesystem_and_path(spark, path)
    stream = fs.open(location)
    try:
        return getattr(spark._jvm, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    write_bytes(spark, path, content.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial write."""
    fs, location = _get_filesystem_and_path(spark, path)
    temp_path = _get_hadoop_class(spark, "Path")(
        location.getParent(), f".draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not _is_local(fs) and fs.exists(location):
        _rename_with_overwrite(spark, temp_path, location)
    elif not fs.rename(temp_path, location):
        raise OSError(f"Cannot write {path}")


def _rename_with_overwrite(spark: SparkSession, draft, location) -> None:
    """Rename with ``OVERWRITE``, which distributed file systems require to replace a file."""
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        location.toUri(), hadoop_conf
    )
    file_context.rename(draft, location, options)


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def write_json(
    spark: SparkSession,
    path: str,
    value: Any,
    indent: int | None = None,
    strict: bool = False,
) -> None:
    """Write ``value`` as JSON. ``strict`` rejects NaN and infinities, which are not portable."""
    content = json.dumps(value, ensure_ascii=False, indent=indent, allow_nan=not strict)
    write_text(spark, path, content)
