"""Read CSV files of any size using the same parsing rules as uploads (see ``functions.csv_text``).

Spark's built-in reader cannot enforce these rules: it accepts unclosed quotes, drops extra fields, and needs multiline
mode, which makes every file non-splittable, if any file has a quoted line break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.functions.csv_text import (
    NO_HEADER_ERROR,
    has_unclosed_quote,
    csv_format_error,
    has_value,
    split_record,
)
from tidegauge.operators.ordering import sum_preceding
from tidegauge.workspace import materialize

HEADER_MISMATCH_ERROR = "a file has another header than the rest"


def source_file() -> Column:
    """Return the URI of each row's source file, normalized to match ``storage.list_data_files``."""
    return F.replace(F.col("_metadata.file_path"), F.lit(":///"), F.lit(":/"))


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Parse CSV files once and materialize each record's ``file``, ``place`` (position in the file) and ``fields``.

    ``fields`` is null if the record has an unclosed quote. Files are split across tasks; only those with multiline
    quoted fields are each shuffled into a single partition.
    """
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("line_no")
    )
    lines = spark.read.text(list(paths), lineSep="\n").select(
        "value", source_file().alias("file"), "_metadata"
    )
    multiline_files = [
        row.file
        for row in lines.filter(has_unclosed_quote(F.col("value")))
        .select("file")
        .distinct()
        .collect()
    ]
    is_multiline = F.col("file").isin(multiline_files)
    records = lines.filter(~is_multiline).select(
        "file", position.alias("place"), "value"
    )
    if multiline_files:
        records = records.union(
            _merge_multiline_records(
                lines.filter(is_multiline).select(
                    "file", position.alias("place"), "value"
                )
            )
        )
    record = F.expr(r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)")
    records = records.filter(~record.eqNullSafe(""))
    return materialize(
        records.select("file", "place", split_record(record).alias("fields"))
    )


def describe_files(records: DataFrame) -> DataFrame:
    """Return each non-empty file's header, header position, format error (``flaw``, or null), and row and null counts."""

    def count_non_null(column: str) -> Column:
        return F.array_size(F.filter(column, has_value))

    file_stats = records.groupBy("file").agg(
        F.min("place").alias("header_place"),
        F.min_by("fields", "place").alias("header"),
        F.expr("count(*) - 1 AS row_count"),
        F.expr("bool_or(fields IS NULL) AS is_unclosed"),
        F.max(F.array_size("fields")).alias("longest"),
        F.sum(count_non_null("fields")).alias("filled"),
    )
    num_columns = F.array_size("header")
    return file_stats.select(
        "file",
        "header",
        "header_place",
        csv_format_error(F.col("is_unclosed"), num_columns, F.col("longest")).alias(
            "flaw"
        ),
        "row_count",
        (
            F.col("row_count") * num_columns
            - F.col("filled")
            + count_non_null("header")
        ).alias("null_count"),
    )


def aggregate_file_errors() -> Column:
    """Aggregate ``describe_files`` output into one error message, or null if the files form a valid table."""
    header_error = F.when(F.count("header") == 0, NO_HEADER_ERROR).when(
        F.min("header") != F.max("header"), HEADER_MISMATCH_ERROR
    )
    return F.coalesce(F.min("flaw"), header_error).alias("flaw")


def drop_header_rows(records: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Join records to their ``describe_files`` output and filter out each file's header row."""
    return records.join(file_stats, "file").filter("place != header_place")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate lines that belong to the same CSV record.

    Each line preserves the in-quotes state, toggles it, or resets it to a value independent of the previous state. The
    current state can therefore be derived from the last reset and the number of toggles since.
    """
    file_window = Window.partitionBy("file").orderBy("place")
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    state_if_unquoted, state_if_quoted = (
        has_unclosed_quote(F.concat(F.lit(prefix), "value")).cast("int")
        for prefix in ("", '"')
    )
    last_reset = F.last(
        F.expr("IF(from_outside = from_inside, from_outside + flips, NULL)"),
        ignorenulls=True,
    )
    concat_sql = (
        "array_join(sort_array(collect_list(struct(place, value))).value, '\\n')"
    )
    return (
        lines.withColumns(
            {"from_outside": state_if_unquoted, "from_inside": state_if_quoted}
        )
        .withColumn(
            "flips",
            F.count_if(F.expr("from_outside > from_inside")).over(running_window),
        )
        .withColumn(
            "ends_record",
            1 - (F.zeroifnull(last_reset.over(running_window)) + F.col("flips")) % 2,
        )
        .withColumn("record_no", sum_preceding("ends_record", file_window))
        .groupBy("file", "record_no")
        .agg(
            F.min("place").alias("place"),
            F.expr(f"IF(max(ends_record) = 1, {concat_sql}, NULL) AS value"),
        )
        .drop("record_no")
    )
