"""File system helpers that complement Spark's readers and work on any Hadoop-compatible file system."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_HEAD_READ_BYTES = 4096
_FOOTER_READ_BYTES = 1 << 16
# A Parquet file ends with its footer, the four-byte footer length, and these magic bytes.
_PARQUET_MAGIC = b"PAR1"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_completion_time(spark: SparkSession, path: str) -> int | None:
    """Return the modification time of the directory's `_SUCCESS` marker in epoch milliseconds, or None if absent."""
    fs, success_marker = _get_filesystem_and_path(spark, f"{path}/_SUCCESS")
    return (
        fs.getFileStatus(success_marker).getModificationTime()
        if fs.exists(success_marker)
        else None
    )


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def ensure_directory(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, creating the target's parent directory if needed."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}.")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_character(spark: SparkSession, uri: str) -> str:
    """Return a file's first non-whitespace ASCII character, or an empty string. Reads only the start of the file."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, getattr(spark._jvm, "java.net.URI")(uri)
    )
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    stream = codec.createInputStream(raw_stream) if codec else raw_stream
    try:
        while chunk := bytes(stream.readNBytes(_HEAD_READ_BYTES)):
            if text := chunk.decode("ascii", errors="ignore").lstrip():
                return text[0]
        return ""
    finally:
        stream.close()


def read_parquet_schema(spark: SparkSession, path: str) -> pa.Schema | None:
    """Read the schema from the footer of a Parquet file, or of a directory's first part file.

    Returns None if there is no such file or its last `_FOOTER_READ_BYTES` bytes do not contain a complete footer.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.globStatus(
        hadoop_path if fs.isFile(hadoop_path) else hadoop_path.suffix("/part-*.parquet")
    )
    if not statuses:
        return None
    stream = fs.open(statuses[0].getPath())
    try:
        stream.seek(max(0, statuses[0].getLen() - _FOOTER_READ_BYTES))
        tail = bytes(stream.readAllBytes())
    finally:
        stream.close()
    has_full_footer = tail.endswith(_PARQUET_MAGIC) and int.from_bytes(
        tail[-8:-4], "little"
    ) + 8 <= len(tail)
    return pq.read_schema(pa.BufferReader(tail)) if has_full_footer else None


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(serialize_json(document).encode())
    finally:
        stream.close()


def serialize_json(document: dict) -> str:
    """Serialize a document to deterministic JSON, as written by `write_json`."""
    return json.dumps(document, indent=2, sort_keys=True, default=repr) + "\n"


def fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Hash the names, sizes and modification times of all files under the paths, without reading their contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    file_digest = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    file_count, digest = files_df.agg(F.count("*"), F.sum(file_digest)).first()
    return f"{file_count}:{digest}"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
