"""Load application files into one table, with a log of accepted and rejected files."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge import storage
from tidegauge.errors import UnsupportedFormatError
from tidegauge.functions.columns import count_true, is_missing, sum_columns, text
from tidegauge.functions.csv_text import NO_HEADER_ERROR
from tidegauge.operators import uploads
from tidegauge.operators.reshape import (
    conform_to_schema,
    local_table,
    ensure_min_partitions,
    union_by_name,
)
from tidegauge.operators.uploads import UploadLayout
from tidegauge.sources import csv_files
from tidegauge.sources.files import detect_format, read_table
from tidegauge.sources.load_table import LoadTable
from tidegauge.workspace import cached, materialize

CORRUPT_PARQUET_REASON = "it holds no readable Parquet data"
UPLOAD_SCHEMA = "file_id bigint, file_name string, content string"
FILE_LOG_SCHEMA = """
    file_id bigint, file_name string, status string, reason string, missing_columns array<string>, row_count bigint,
    column_count int, null_count bigint, size_bytes bigint"""


class ApplicationStore:
    """Stores the ``rows`` of accepted files and the log of all ``files``.

    A load's log is written after its rows and acts as their commit marker. If a load is interrupted between the two
    writes, its rows are invisible to readers and the next load overwrites them.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, layout: UploadLayout
    ) -> None:
        self.layout = layout
        self._rows = LoadTable(spark, storage.join(output_dir, "rows"))
        self._files = LoadTable(spark, storage.join(output_dir, "files"))
        self._no_files = local_table(spark, [], FILE_LOG_SCHEMA)

    def rows(self) -> DataFrame:
        """Return all committed rows with their ``file_id``."""
        return self._rows.read(before=self.next_load())

    def files(self) -> DataFrame:
        """Return one row per submitted file, with its status, rejection reason and counts."""
        return self._files.read(like=self._no_files)

    def next_load(self) -> int:
        """Return the next load number."""
        return self._files.next_load()

    def put(self, load: int, rows_df: DataFrame, file_log_df: DataFrame) -> DataFrame:
        """Store typed rows and their file log entries as one load, and return those entries."""
        self._rows.put(load, rows_df)
        return self._files.put(load, conform_to_schema(file_log_df, FILE_LOG_SCHEMA))

    def put_uploads(self, load: int, uploads_df: DataFrame) -> DataFrame:
        """Validate uploaded files and store them as one load. Rejected files are logged and do not block the rest."""
        with cached(
            uploads.parse_uploads(
                conform_to_schema(uploads_df, UPLOAD_SCHEMA), self.layout.required
            )
        ) as parsed_df:
            return self.put(
                load,
                uploads.typed_rows(parsed_df, self.layout),
                uploads.upload_report(parsed_df),
            )


def load_uploads(
    spark: SparkSession, path: str, output_dir: str, layout: UploadLayout
) -> DataFrame:
    """Load unprocessed files from a CSV or Parquet table of uploads, and return the full file log."""
    uploads_df = ensure_min_partitions(
        read_table(spark, path, ["file_id", "file_name", "content"])
    )
    store = ApplicationStore(spark, output_dir, layout)
    if load := store.next_load():
        uploads_df = uploads_df.join(store.files(), "file_id", "left_anti")
    store.put_uploads(load, uploads_df)
    return store.files()


def load_data_files(
    spark: SparkSession, paths: Sequence[str], output_dir: str, layout: UploadLayout
) -> DataFrame:
    """Load CSV or Parquet files that are too large to be uploaded as text, and return the full file log.

    All CSV files are read together, as are Parquet files that share a schema, and they are stored as one load. Rejected
    files are logged and do not block the rest. A file is identified by its qualified path, size and modification time.
    It may be read by multiple tasks, so its ``row_no`` is null. A directory counts as one file.
    """
    for path in paths:
        storage.require_exists(spark, path, "data")
    store = ApplicationStore(spark, output_dir, layout)
    paths_by_id = {_file_id(spark, path): str(path) for path in paths}
    ids_df = local_table(
        spark, [{"file_id": file_id} for file_id in paths_by_id], "file_id bigint"
    )
    new_paths = {
        file_id: paths_by_id[file_id]
        for (file_id,) in ids_df.join(store.files(), "file_id", "left_anti").collect()
    }
    if new_paths:
        batch = _FileBatch(spark, new_paths, layout)
        store.put(
            store.next_load(),
            batch.rows(),
            local_table(spark, batch.log.values(), FILE_LOG_SCHEMA),
        )
    return store.files()


def _file_id(spark: SparkSession, path: str) -> int:
    return int.from_bytes(
        hashlib.sha256(storage.path_fingerprint(spark, path).encode()).digest()[:8],
        signed=True,
    )


class _FileBatch:
    """Validates files keyed by id, and exposes their ``log`` entries and the ``rows`` of the accepted files."""

    def __init__(
        self, spark: SparkSession, paths: Mapping[int, str], layout: UploadLayout
    ) -> None:
        self._spark = spark
        self._paths = paths
        self._layout = layout
        self._fields = {**layout.text, **layout.numeric}
        self._parts = {
            file_id: storage.list_data_files(spark, path)
            for file_id, path in paths.items()
        }
        self._accepted = [local_table(spark, [], "file_id bigint, cells array<string>")]
        self.log = {
            file_id: {"file_id": file_id, "file_name": storage.base_name(path)}
            | {
                "size_bytes": storage.size_bytes(spark, path),
                "status": uploads.UNREADABLE,
            }
            for file_id, path in paths.items()
        }
        ids_by_format = defaultdict(list)
        for file_id, path in paths.items():
            try:
                ids_by_format[detect_format(spark, path)].append(file_id)
            except UnsupportedFormatError as error:
                self.log[file_id] |= {
                    "status": uploads.UNSUPPORTED,
                    "reason": str(error),
                }
        if ids_by_format["csv"]:
            self._check_csv(ids_by_format["csv"])
        for expected_counts in self._by_schema(ids_by_format["parquet"]):
            self._check_parquet(expected_counts)

    def rows(self) -> DataFrame:
        cells = (F.get("cells", i).alias(name) for i, name in enumerate(self._fields))
        raw_df = union_by_name(self._accepted).select(
            "file_id", F.expr("int(NULL) AS row_no"), *cells
        )
        return uploads.type_cells(raw_df, self._layout)

    def _check_csv(self, file_ids: Sequence[int]) -> None:
        for file_id in file_ids:
            self.log[file_id]["reason"] = NO_HEADER_ERROR
        part_paths = {
            storage.escape_glob(part.path)
            for file_id in file_ids
            for part in self._parts[file_id]
        }
        records_df = csv_files.read_records(self._spark, sorted(part_paths))
        files_df = materialize(csv_files.describe_files(records_df))
        agg_exprs = (
            csv_files.aggregate_file_errors(),
            F.first("header"),
            *sum_columns("row_count", "null_count"),
        )
        for file_id, error, *stats in (
            self._with_ids(files_df, file_ids)
            .groupBy("file_id")
            .agg(*agg_exprs)
            .collect()
        ):
            self.log[file_id] |= {"reason": error} if error else self._verdict(*stats)

        field_indices = F.array(
            *(
                F.array_position("header", field).cast("int") - 1
                for field in self._fields.values()
            )
        )
        rows_df = csv_files.drop_header_rows(
            records_df, files_df.withColumn("places", field_indices)
        )
        self._accept(
            rows_df,
            [F.get("fields", F.col("places")[i]) for i in range(len(self._fields))],
            "file",
            file_ids,
        )

    def _by_schema(self, file_ids: Sequence[int]) -> list[dict[int, int]]:
        """Group Parquet files that can be read together, mapping each file id to its footer row count."""
        groups = defaultdict(dict)
        for file_id in file_ids:
            self.log[file_id]["reason"] = CORRUPT_PARQUET_REASON
            try:
                footers = [
                    storage.read_parquet_footer(self._spark, part.path)
                    for part in self._parts[file_id]
                ]
            except (Py4JJavaError, PySparkException):
                continue
            if footers:
                # Read each directory separately, because partition discovery may add columns.
                group_key = (
                    file_id
                    if storage.is_directory(self._spark, self._paths[file_id])
                    else footers[0][0]
                )
                groups[group_key][file_id] = sum(row_count for _, row_count in footers)
        return list(groups.values())

    def _check_parquet(self, expected_counts: Mapping[int, int]) -> None:
        """Validate files by scanning every column. A corrupt file yields fewer rows than its footer declares."""
        paths = [
            storage.escape_glob(self._paths[file_id]) for file_id in expected_counts
        ]
        try:
            df = self._spark.read.option("ignoreCorruptFiles", True).parquet(*paths)
        except (Py4JJavaError, PySparkException):
            return
        nulls_per_row = count_true([is_missing(column) for column in df.schema])
        counts_df = self._with_ids(
            df.select(csv_files.source_file(), nulls_per_row).toDF("file", "gaps"),
            list(expected_counts),
        )
        stats = {
            row[0]: row[1:]
            for row in counts_df.groupBy("file_id")
            .agg(F.count("*"), F.sum("gaps"))
            .collect()
        }
        for file_id, expected_count in expected_counts.items():
            row_count, null_count = stats.get(file_id, (0, 0))
            if row_count == expected_count:
                self.log[file_id] |= self._verdict(df.columns, row_count, null_count)

        if valid_paths := [
            path
            for path, file_id in zip(paths, expected_counts)
            if self.log[file_id]["status"] == uploads.OK
        ]:
            cells = [
                text(field) if field in df.columns else F.lit(None)
                for field in self._fields.values()
            ]
            valid_df = self._spark.read.schema(df.schema).parquet(*valid_paths)
            self._accept(
                valid_df, cells, csv_files.source_file(), list(expected_counts)
            )

    def _verdict(self, header: Sequence[str], row_count: int, null_count: int) -> dict:
        missing_cols = [name for name in self._layout.required if name not in header]
        return {
            "status": uploads.MISSING_COLUMNS if missing_cols else uploads.OK,
            "reason": (
                f"the header lacks {', '.join(missing_cols)}" if missing_cols else None
            ),
            "missing_columns": missing_cols,
            "row_count": row_count,
            "column_count": len(header),
            "null_count": null_count,
        }

    def _accept(
        self,
        df: DataFrame,
        cells: Sequence[Column],
        file_col: Column | str,
        file_ids: Sequence[int],
    ) -> None:
        df = df.select(file_col, F.array(*cells).cast("array<string>")).toDF(
            "file", "cells"
        )
        accepted_ids = [
            file_id for file_id in file_ids if self.log[file_id]["status"] == uploads.OK
        ]
        self._accepted.append(self._with_ids(df, accepted_ids).drop("file"))

    def _with_ids(self, df: DataFrame, file_ids: Sequence[int]) -> DataFrame:
        id_lookup = (
            {"file": part.uri, "file_id": file_id}
            for file_id in file_ids
            for part in self._parts[file_id]
        )
        return df.join(
            local_table(self._spark, id_lookup, "file string, file_id bigint"), "file"
        )
