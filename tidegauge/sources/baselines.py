"""Read and write baselines as profile tables or JSON: ``{"num_samples": n, "features": {name: {statistics}}}``."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge import storage
from tidegauge.errors import CorruptSourceError, SchemaError
from tidegauge.functions.columns import NUMERICAL, quote_identifier
from tidegauge.operators import profiling
from tidegauge.operators.baseline import BASELINE_COLUMNS
from tidegauge.operators.quality import require_columns
from tidegauge.operators.reshape import conform_to_schema, with_pushdown_barrier
from tidegauge.sources.files import read_table
from tidegauge.workspace import materialize

BASELINE_FILE = "baseline.json"
# Maps each per-feature JSON key to its profile column and data type.
FEATURE_KEYS = {
    "type": ("feature_type", "string"),
    "mean": ("mean_value", "double"),
    "std": ("std_value", "double"),
    "min": ("min_value", "double"),
    "25%": ("p25", "double"),
    "50%": ("p50", "double"),
    "75%": ("p75", "double"),
    "max": ("max_value", "double"),
    "missing_count": ("missing_count", "bigint"),
    "deciles": ("deciles", "array<double>"),
    "quantiles_100": ("quantiles_100", "array<double>"),
    "frequencies": ("frequencies", "map<string, double>"),
    "unique_categories": ("unique_categories", "bigint"),
}
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
CHUNKS_PER_WRITE = 10_000


def parse_baselines(documents: DataFrame) -> DataFrame:
    """Explode each row's JSON ``content`` into one row per feature, with ``feature_order`` and ``status`` columns.

    Missing keys become null. A document produces a single row if it is ``invalid`` (not exactly one complete
    JSON object) or ``empty`` (has no features).
    """
    # from_json ignores trailing content. Wrap the document in an array with a sentinel element to detect it.
    elements = F.from_json(
        F.concat(F.lit("["), "content", F.lit("\n,0]")),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    is_object = (F.array_size(elements) == 2) & F.col("content").rlike(
        r"(?s)\A\s*\{.*\}\s*\z"
    )
    document = F.when(
        is_object,
        F.from_json("content", "num_samples bigint, features map<string, string>"),
    )
    stats_schema = ", ".join(
        f"{quote_identifier(key)} {data_type}"
        for key, (_, data_type) in FEATURE_KEYS.items()
    )
    passthrough_columns = [name for name in documents.columns if name != "content"]
    return (
        with_pushdown_barrier(documents, "document", document)
        .select(
            *passthrough_columns,
            F.expr("document IS NULL AS is_invalid"),
            "document.num_samples",
            F.posexplode_outer("document.features").alias(
                "place", "feature", "statistics"
            ),
        )
        .withColumn("statistics", F.from_json("statistics", stats_schema))
        .selectExpr(
            *passthrough_columns,
            "coalesce(place + 1, 0) AS feature_order",
            "CASE WHEN is_invalid THEN 'invalid' WHEN place IS NULL THEN 'empty' ELSE 'ok' END AS status",
            "feature",
            "IF(place IS NULL, NULL, num_samples) AS num_samples",
            *(
                f"statistics.{quote_identifier(key)} AS {column}"
                for key, (column, _) in FEATURE_KEYS.items()
            ),
        )
        .withColumn(
            "feature_type",
            F.expr(f"IF(status = 'ok', coalesce(feature_type, '{NUMERICAL}'), NULL)"),
        )
    )


def write_baseline(profile: DataFrame, path: str) -> None:
    """Save ``baseline_rows``, or a profile with frequencies, as JSON, atomically replacing any existing file.

    The JSON is streamed, so it supports any number of categories. If the path does not end in ``.json``, the rows are
    saved as a Parquet table instead, which is written and read in parallel and can hold multiple baselines.
    """
    baseline_df = profiling.as_baseline_rows(profile)
    if not _is_json_path(path):
        with storage.replacing(profile.sparkSession, path) as target:
            baseline_df.write.parquet(target)
        return
    if group_keys := set(baseline_df.columns) - {
        *StructType.fromDDL(profiling.PROFILE_SCHEMA).names,
        "category",
        "share",
    }:
        raise ValueError(
            f"A document holds one baseline; save the baselines by {sorted(group_keys)} as a table"
        )
    chunks = _iter_json_chunks(
        materialize(baseline_df)
        .orderBy("feature_order", "feature", "category")
        .toLocalIterator()
    )
    storage.write_text(
        profile.sparkSession,
        path,
        iter(lambda: "".join(islice(chunks, CHUNKS_PER_WRITE)), ""),
    )


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Read a profile from a JSON document (one row per feature) or a table (which may hold multiple baselines).

    JSON is parsed once on an executor and materialized. Raises ``FileNotFoundError`` if the source is missing, or
    ``CorruptSourceError`` if it is not a valid baseline.
    """
    storage.require_exists(spark, path, "baseline")
    if not _is_json_path(path):
        try:
            baseline_df = read_table(spark, path, BASELINE_COLUMNS)
            return (
                baseline_df
                if "frequencies" in baseline_df.columns
                else require_columns(baseline_df, ["category", "share"])
            )
        except SchemaError as error:
            raise CorruptSourceError(f"{path} is not a baseline: {error}") from error
    raw_df = spark.read.text(storage.escape_glob(path), wholetext=True).selectExpr(
        "try_validate_utf8(value) AS content"
    )
    parsed_df = materialize(parse_baselines(raw_df))
    if parsed_df.filter("status != 'invalid'").isEmpty():
        raise CorruptSourceError(f"{path} is not one complete JSON object")
    return conform_to_schema(
        parsed_df.filter("status = 'ok'"), profiling.PROFILE_SCHEMA
    )


def _iter_json_chunks(rows: Iterator[Row]) -> Iterator[str]:
    """Serialize baseline rows to chunks of JSON text. The rows must already be ordered by feature."""
    to_json = partial(json.dumps, ensure_ascii=False)
    head = list(islice(rows, 1))
    yield f'{{\n  "num_samples": {to_json(head[0].num_samples if head else 0)},\n  "features": {{'
    for index, (feature, group) in enumerate(
        groupby(chain(head, rows), lambda row: row.feature)
    ):
        row = next(group)
        stats = {
            key: row[column]
            for key, (column, _) in FEATURE_KEYS.items()
            if column in row
        }
        yield f"{',' * bool(index)}\n    {to_json(feature)}: {{"
        yield ",".join(
            f"\n      {to_json(key)}: {to_json(value)}"
            for key, value in stats.items()
            if value is not None
        )
        if row.category is not None:
            yield f',\n      "frequencies": {{\n        {to_json(row.category)}: {to_json(row.share)}'
            yield from (
                f",\n        {to_json(next_row.category)}: {to_json(next_row.share)}"
                for next_row in group
            )
            yield "\n      }"
        yield "\n    }"
    yield "\n  }\n}\n"


def _is_json_path(path: str) -> bool:
    return str(path).lower().endswith(".json")
