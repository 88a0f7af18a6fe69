"""Batch and streaming readers that detect the file format by extension, and a writer for job output tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import PurePosixPath

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge import storage
from tidegauge.errors import CorruptSourceError, UnsupportedFormatError
from tidegauge.functions.columns import named
from tidegauge.functions.csv_text import DECIMAL_NUMBER, cell_value
from tidegauge.operators.quality import require_columns, table_metadata
from tidegauge.sources.csv_files import (
    drop_header_rows,
    describe_files,
    aggregate_file_errors,
    read_records,
)
from tidegauge.workspace import materialize

FORMATS = {".csv": "csv", ".parquet": "parquet", ".pq": "parquet"}
DECLARED_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
}
# A CSV column is inferred as the first type whose pattern matches all its values, falling back to string.
CSV_TYPE_PATTERNS = {
    "bigint": r"\A *[+-]?\d{1,18} *\z",
    "double": DECIMAL_NUMBER,
    "boolean": r"\A(?i:true|false)\z",
}


def detect_format(spark: SparkSession, path: str) -> str:
    """Return ``csv`` or ``parquet`` based on the extension (case-insensitive). Directories default to Parquet."""
    storage.require_exists(spark, path, "data")
    suffix = PurePosixPath(storage.base_name(path)).suffix.lower()
    if suffix in FORMATS:
        return FORMATS[suffix]
    if storage.is_directory(spark, path):
        return "parquet"
    raise UnsupportedFormatError(
        f"Cannot read {path}: the supported suffixes are {', '.join(FORMATS)}"
    )


def read_table(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    schema: str | None = None,
) -> DataFrame:
    """Read a CSV or Parquet file or directory, and check that it has the required columns.

    Raises ``FileNotFoundError``, ``UnsupportedFormatError``, ``CorruptSourceError`` or ``SchemaError``. Passing a CSV
    ``schema`` avoids the extra scans needed for schema inference.
    """
    if detect_format(spark, path) == "parquet":
        return require_columns(read_parquet(spark, path), required)
    if schema:
        return require_columns(
            spark.read.csv(str(path), schema, **DECLARED_CSV_OPTIONS), required
        )
    return _infer_types(require_columns(read_csv_text(spark, path), required))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet data regardless of extension; raises ``CorruptSourceError`` if the footer is unreadable."""
    try:
        return spark.read.parquet(str(path))
    except (Py4JJavaError, PySparkException) as error:
        raise CorruptSourceError(f"{path} holds no readable Parquet data") from error


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV data as string columns, parsing it only once. Absent fields and missing-value tokens become null.

    Raises ``CorruptSourceError`` for an unclosed quote, a row with too many fields, or mismatched headers within a
    directory. Empty or duplicate column names are suffixed with the column index.
    """
    records = read_records(spark, [storage.escape_glob(path)])
    file_stats = materialize(describe_files(records))
    format_error, header = file_stats.agg(
        aggregate_file_errors(), F.first("header")
    ).first()
    if format_error:
        raise CorruptSourceError(f"Cannot read {path}: {format_error}")
    lowercase_names = [name.lower() for name in header]
    names = [
        name if name and lowercase_names.index(name.lower()) == i else f"{name}_{i}"
        for i, name in enumerate(header)
    ]
    columns = (
        cell_value(F.get("fields", i)).alias(name) for i, name in enumerate(names)
    )
    return drop_header_rows(records, file_stats).select(*columns)


def _infer_types(df: DataFrame) -> DataFrame:
    def infer_column_type(name: str) -> Column:
        candidates = (
            F.when(F.bool_and(named(name).rlike(pattern)), data_type)
            for data_type, pattern in CSV_TYPE_PATTERNS.items()
        )
        return F.coalesce(*candidates, F.lit("string"))

    column_types = zip(
        df.columns, df.agg(*map(infer_column_type, df.columns)).first(), strict=True
    )
    return df.select(
        *(named(name).cast(data_type).alias(name) for name, data_type in column_types)
    )


def file_metadata(
    spark: SparkSession, path: str, required: Sequence[str] = ()
) -> DataFrame:
    """Return ``table_metadata`` for a data file or directory, plus its ``file_name`` and ``size_bytes``."""
    return table_metadata(read_table(spark, path), required).select(
        F.lit(storage.base_name(path)).alias("file_name"),
        F.lit(storage.size_bytes(spark, path)).cast("bigint").alias("size_bytes"),
        "*",
    )


def save_table(df: DataFrame, output_dir: str, name: str, **options: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` in ``output_dir``, replacing any previous output, and read it back."""
    path = storage.join(output_dir, name)
    with storage.replacing(df.sparkSession, path) as target:
        df.write.options(**options).parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Read a CSV or Parquet file or directory as a stream with an explicit schema."""
    file_format = detect_format(spark, path)
    options = {
        "maxFilesPerTrigger": max_files_per_trigger,
        **(DECLARED_CSV_OPTIONS if file_format == "csv" else {}),
    }
    # The streaming file source requires a directory or glob, so convert a single file path to a glob matching only it.
    source = (
        str(path)
        if storage.is_directory(spark, path)
        else re.sub(r"(.)$", r"[\1]", str(path))
    )
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(source)
    )
