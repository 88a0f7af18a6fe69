"""The ``warc`` format, a Python data source for reading and writing web archives.

Each row is one record. ``payload`` is its content block, excluding the ``http_headers`` of an HTTP message, and
``path`` is its source file. Every other column maps to a header field: ``record_type`` to WARC-Type, ``target_uri`` to
WARC-Target-URI, ``content_type`` to Content-Type, and so on for any field in the schema. Missing fields are null.
Chunked payloads are dechunked; payloads with a Content-Encoding stay compressed.

Predicates on header columns are pushed down. Headers are parsed first, and a block is decoded only if its record
matches the filters and the schema includes a block column.

Spark 4.1 retains the filters last pushed into a loaded Python source and applies them to every other use of the same
DataFrame, which silently drops rows. Pushdown is therefore opt-in through the ``pushFilters`` option, and the caller
must use a single predicate per load. ``web_archive.read_warc`` does both.
"""

from __future__ import annotations

import io
import operator
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType, StructType

from tidegauge.llm.files import resolve_filesystem, unique_file_name
from tidegauge.llm.warc_records import (
    BLANK_LINE,
    RecordReader,
    encode_record,
    split_http_message,
)

SCHEMA = """
    path string, record_type string, record_id string, date string, target_uri string, content_type string,
    content_length long, payload_digest string, refers_to string, http_headers string, payload binary"""
BLOCK_COLUMNS = ("http_headers", "payload")
SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
PARTITION_BYTES = 128 << 20
FILE_BYTES = 256 << 20
BATCH_BYTES = 4 << 20
_ROW_BYTES = 512
_READ_BUFFER = 1 << 20
_STAGING_DIR = "_pending"

_FILTER_OPERATORS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, options: value in options
    or (None if None in options else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcDataSource(api.DataSource):
    """Read options: ``maxPartitionBytes``, ``minPartitions``, ``pushFilters``. Write option: ``maxFileBytes``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(
            self.options["path"], int(self.options.get("maxFileBytes", FILE_BYTES))
        )


def field_name(column: str) -> str:
    """Return the WARC header field name for a column."""
    words = column.replace("record_type", "type").split("_")
    name = "-".join(
        word.upper() if word in ("id", "ip", "uri") else word.capitalize()
        for word in words
    )
    return name if words[0] == "content" else f"WARC-{name}"


class WarcReader(api.DataSourceReader):
    """Reads one archive, or a directory recursively. Archives are not splittable: a payload may look like records."""

    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        self._path, self._schema = options["path"], schema
        self._partition_bytes = int(options.get("maxPartitionBytes", PARTITION_BYTES))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._takes_filters = options.get("pushFilters", "false").lower() == "true"
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        """Push down supported filters on header columns and return the rest for Spark to evaluate."""
        self._filters = [
            predicate
            for predicate in filters
            if self._takes_filters and self._is_on_header(predicate)
        ]
        return [predicate for predicate in filters if predicate not in self._filters]

    def partitions(self) -> list[api.InputPartition]:
        """Bin-pack the files, largest first, into partitions of similar size."""
        file_system, location = resolve_filesystem(self._path)
        files = [file_system.get_file_info(location)]
        if not files[0].is_file:
            files = [
                file
                for file in file_system.get_file_info(
                    fs.FileSelector(location, recursive=True)
                )
                if file.is_file
                and file.path.lower().endswith(SUFFIXES)
                and not _is_hidden(file.path[len(location) :])
            ]
        target_bytes = min(
            self._partition_bytes,
            sum(file.size for file in files) / self._min_partitions,
        )
        groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if groups[-1] and group_bytes + file.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [api.InputPartition(group) for group in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the partition's matching records in batches of bounded size. A corrupt archive fails the task."""
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._records, partition.value)):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if batch_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _records(self, path: str) -> Iterator[dict]:
        fields = {
            name: field_name(name).lower()
            for name in self._schema.names
            if name not in BLOCK_COLUMNS
        }
        integer_columns = [
            column.name
            for column in self._schema
            if isinstance(column.dataType, IntegralType)
        ]
        try:
            with io.BufferedReader(
                resolve_filesystem(self._path)[0].open_input_file(path), _READ_BUFFER
            ) as file:
                reader = RecordReader(file)
                for header in reader:
                    row = {
                        name: header.get(field) for name, field in fields.items()
                    } | {"path": path}
                    row |= {
                        name: int(row[name]) if row[name] else None
                        for name in integer_columns
                    }
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self._filters
                    ):
                        needs_block = len(fields) < len(self._schema)
                        yield (
                            row | _split_block(header, reader.block())
                            if needs_block
                            else row
                        )
        except (ValueError, zlib.error) as error:
            raise ValueError(f"{path} is not a readable archive: {error}") from error

    def _is_on_header(self, predicate: api.Filter) -> bool:
        if isinstance(predicate, api.Not):
            return self._is_on_header(predicate.child)
        return (
            isinstance(
                predicate,
                (*_FILTER_OPERATORS, api.IsNull, api.IsNotNull, api.EqualNullSafe),
            )
            and predicate.attribute[0] not in BLOCK_COLUMNS
            and isinstance(
                self._schema[predicate.attribute[0]].dataType,
                (StringType, IntegralType),
            )
        )


def _is_hidden(relative_path: str) -> bool:
    return any(name.startswith(("_", ".")) for name in relative_path.split("/"))


def _evaluate_filter(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter against a row using SQL's three-valued logic."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if op := _FILTER_OPERATORS.get(type(predicate)):
        return (
            None
            if value is None or predicate.value is None
            else op(value, predicate.value)
        )
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    return (value is None) == isinstance(predicate, api.IsNull)


def _split_block(header: dict[str, str], block: bytes) -> dict:
    if not header.get("content-type", "").lower().startswith("application/http"):
        return {"payload": block}
    http_headers, payload = split_http_message(block)
    return {"http_headers": http_headers.decode("latin-1"), "payload": payload}


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    """The names of the files written by one successful task attempt."""

    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Appends archives to a directory. Files are staged until job commit, so failed attempts are never visible."""

    def __init__(self, path: str, file_bytes: int) -> None:
        self._path, self._file_bytes = path, file_bytes

    def write(self, iterator: Iterable[pa.RecordBatch]) -> WarcCommitMessage:
        """Write a partition's rows, rolling over to a new file at the size limit."""
        file_system, output_dir = resolve_filesystem(self._path)
        file_system.create_dir(f"{output_dir}/{_STAGING_DIR}")
        records = chain.from_iterable(map(_encode_rows, iterator))
        file_names = []
        for first_record in records:
            file_names.append(
                unique_file_name(
                    TaskContext.get().partitionId(), len(file_names), ".warc.gz"
                )
            )
            staging_path = f"{output_dir}/{_STAGING_DIR}/{file_names[-1]}"
            with file_system.open_output_stream(
                staging_path, compression=None, buffer_size=_READ_BUFFER
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return WarcCommitMessage(file_names)

    def commit(self, messages: Sequence[WarcCommitMessage]) -> None:
        """Move the staged files of committed task attempts into the output directory."""
        file_system, output_dir = resolve_filesystem(self._path)
        file_system.create_dir(output_dir)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            file_system.move(
                f"{output_dir}/{_STAGING_DIR}/{name}", f"{output_dir}/{name}"
            )


def _encode_rows(batch: pa.RecordBatch) -> Iterator[bytes]:
    excluded_columns = ("path", "content_length", *BLOCK_COLUMNS)
    fields = {
        name: field_name(name)
        for name in batch.schema.names
        if name not in excluded_columns
    }
    for row in batch.to_pylist():
        if not all(row.get(name) for name in ("record_type", "record_id", "date")):
            raise ValueError("Every record needs a record_type, a record_id and a date")
        http_headers = (
            b""
            if row.get("http_headers") is None
            else row["http_headers"].encode("latin-1") + BLANK_LINE
        )
        warc_header = {
            field: row[name] for name, field in fields.items() if row[name] is not None
        }
        yield encode_record(warc_header, http_headers + (row.get("payload") or b""))
