"""Small-file utilities built on the Hadoop FileSystem API, so paths work on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

# Spark skips underscore-prefixed directories when reading their parent directory.
STAGING_DIR = "_drafts"
BACKUP_DIR = "_replaced"


class DataFile(NamedTuple):
    """A file's fully qualified path and its percent-encoded URI."""

    path: str
    uri: str


def join(base: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def base_name(path: str) -> str:
    """Return the last segment of a path or URI."""
    return str(path).rstrip("/").rpartition("/")[2]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolved against Spark's default file system and working directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError``, with ``description`` in the message, if the path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory, in bytes."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes on creation, rewrite or append, and is identical for equivalent paths."""
    file_system, hadoop_path = _resolve(spark, path)
    path = qualify_path(spark, path)
    if not file_system.exists(hadoop_path):
        return f"{path}:absent"
    return f"{path}:{size_bytes(spark, path)}:{file_system.getFileStatus(hadoop_path).getModificationTime()}"


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(path))


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """List a directory's data files recursively, skipping hidden entries as Spark does. A file path lists itself."""
    file_system, hadoop_path = _resolve(spark, path)
    files = []
    pending = [file_system.getFileStatus(hadoop_path)]
    while pending:
        status = pending.pop()
        entry_path = status.getPath()
        if status.isDirectory():
            pending += [
                child
                for child in file_system.listStatus(entry_path)
                if child.getPath().getName()[0] not in "._"
            ]
        else:
            files.append(
                DataFile(
                    entry_path.toString(),
                    entry_path.toUri().toString().replace(":///", ":/"),
                )
            )
    return files


def read_parquet_footer(spark: SparkSession, path: str) -> tuple[str, int]:
    """Return the schema string and row count from a Parquet file's footer without running a Spark job."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    file = parquet.util.HadoopInputFile.fromPath(
        _resolve(spark, path)[1], spark._jsc.hadoopConfiguration()
    )
    reader = parquet.ParquetFileReader.open(file)
    try:
        return reader.getFileMetaData().getSchema().toString(), reader.getRecordCount()
    finally:
        reader.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file into a string."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str | Iterable[str]) -> None:
    """Atomically write a string or an iterable of chunks to a UTF-8 file, creating parent directories as needed."""
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.getScheme() == "file":
        # Skip the .crc checksum file so that the file stays readable after manual edits.
        file_system = file_system.getRawFileSystem()
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        for chunk in [text] if isinstance(text, str) else text:
            stream.write(chunk.encode("utf-8"))
    finally:
        stream.close()
    rename_enum = _hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _hadoop_class(spark, "FileContext").getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(temp_path, hadoop_path, options)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` on success, or ``path`` itself if it does not exist yet.

    Existing data stays in place until the write completes and is then backed up to a sibling ``_replaced`` directory,
    so neither a failed rerun nor a mistyped output path causes data loss.
    """
    if not exists(spark, path):
        yield str(path)
        return
    parent = _resolve(spark, path)[1].getParent().toString() or "."
    version = (
        f"{base_name(path)}.{datetime.now(UTC):%Y%m%dT%H%M%S}.{uuid.uuid4().hex[:8]}"
    )
    staging_path = join(parent, STAGING_DIR, version)
    yield staging_path
    _move(spark, path, join(parent, BACKUP_DIR, version))
    _move(spark, staging_path, path)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Mark a temporary directory created by this run for deletion when the application exits."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.deleteOnExit(hadoop_path)


def _move(spark: SparkSession, source: str, target: str) -> None:
    file_system, destination = _resolve(spark, target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(_resolve(spark, source)[1], destination):
        raise OSError(f"Could not move {source} to {target}")


def _hadoop_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _hadoop_class(spark, "Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
