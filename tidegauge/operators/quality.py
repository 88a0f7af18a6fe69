"""Data quality checks and summaries for required columns, missing values and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.errors import EmptyInputError, LabelError, SchemaError
from tidegauge.functions.columns import is_missing, named, number, text
from tidegauge.functions.labels import parse_label
from tidegauge.operators.ordering import running_totals
from tidegauge.settings import FeatureSpec


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Return the required columns missing from ``df``, in the order given. Matching is case-sensitive."""
    existing_columns = set(df.columns)
    return [name for name in required if name not in existing_columns]


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return ``df``, or raise ``SchemaError`` if a required column is missing. No data is read."""
    if missing := missing_columns(df, required):
        raise SchemaError(
            f"The table lacks the required columns {missing}; it has {df.columns}"
        )
    return df


def require_non_empty(df: DataFrame, description: str) -> DataFrame:
    """Return ``df``, or raise ``EmptyInputError`` if it is empty."""
    if df.isEmpty():
        raise EmptyInputError(f"The {description} has no rows")
    return df


def resolve_column(df: DataFrame, name: str) -> str:
    """Resolve a column name by exact match, falling back to the first case-insensitive match."""
    matches = [column for column in df.columns if column.lower() == name.lower()]
    if not matches:
        raise SchemaError(f"There is no column {name!r} among {df.columns}")
    return name if name in matches else matches[0]


def target_label(df: DataFrame, target: str) -> Column:
    """Parse the target column as a 0/1 label. Unrecognised values become null."""
    return parse_label(df.schema[resolve_column(df, target)])


def labelled_rows(df: DataFrame, target: str) -> DataFrame:
    """Drop rows with unrecognised labels and replace the target column with the parsed label."""
    label = target_label(df, target)
    return df.filter(label.isNotNull()).withColumn(target, label)


def require_labels(df: DataFrame, target: str) -> DataFrame:
    """Like ``labelled_rows``, but raise ``LabelError`` instead of dropping rows with unrecognised labels."""
    label = target_label(df, target)
    if (
        examples := df.filter(label.isNull())
        .select(named(resolve_column(df, target)))
        .distinct()
        .take(10)
    ):
        raise LabelError(
            f"Column {target!r} holds unrecognised labels such as {[row[0] for row in examples]}"
        )
    return df.withColumn(target, label)


def table_metadata(df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Return one row with the table's shape, column names, null or NaN count and missing required columns."""
    return _missing_by_column(df).select(
        "row_count",
        F.lit(len(df.columns)).alias("column_count"),
        F.lit(df.columns).alias("column_names"),
        F.expr("aggregate(missing, 0L, (total, count) -> total + count) AS null_cells"),
        F.lit(missing_columns(df, required))
        .cast("array<string>")
        .alias("missing_required"),
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Return the count and fraction of null or NaN values for each column that has any."""
    return (
        _missing_by_column(df)
        .select("row_count", F.posexplode("missing").alias("place", "missing_count"))
        .filter("missing_count > 0")
        .select(
            F.get(F.lit(df.columns), F.col("place")).alias("column_name"),
            "missing_count",
            F.expr("missing_count / row_count AS missing_share"),
        )
    )


def _missing_by_column(df: DataFrame) -> DataFrame:
    counts = F.array(*(F.count_if(is_missing(field)) for field in df.schema))
    return df.agg(F.count("*").alias("row_count"), counts.alias("missing"))


def non_missing_counts(
    df: DataFrame,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return each group's row count (``rows``) and a map from feature to non-missing count (``present``)."""
    feature_names = F.lit([*numeric, *categorical]).cast("array<string>")
    counts = F.array(
        *map(F.count, [*map(number, numeric), *map(named, categorical)])
    ).cast("array<bigint>")
    return df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.map_from_arrays(feature_names, counts).alias("present"),
    )


def non_missing_counts_by_feature(
    df: DataFrame,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Explode ``non_missing_counts`` into one row per group and ``feature``, with the count as ``n``."""
    counts_df = non_missing_counts(df, numeric, categorical, keys)
    return counts_df.select(*keys, "rows", F.explode("present").alias("feature", "n"))


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Return ``rows``, ``percentage`` and ``rank`` for each non-null value, ranked by descending frequency."""
    counts_df = (
        df.filter(named(column).isNotNull())
        .groupBy(named(column))
        .agg(F.count("*").alias("rows"))
    )
    ranked_df = running_totals(
        counts_df.withColumn("one", F.lit(1)),
        [],
        [F.desc("rows"), named(column)],
        ["rows", "one"],
    )
    return ranked_df.select(
        named(column),
        "rows",
        F.expr("round(100 * rows / rows_total, 2) AS percentage"),
        F.expr("int(one_before + 1) AS rank"),
    )


def label_check(df: DataFrame, target: str) -> DataFrame:
    """Return one row with class counts, the count and distinct values of unrecognised labels, and a pass flag."""
    raw_label = text(resolve_column(df, target)).alias("stored")
    return (
        df.groupBy(raw_label, target_label(df, target).alias("class"))
        .count()
        .selectExpr(
            "zeroifnull(sum(count) FILTER (WHERE class = 1)) AS positives",
            "zeroifnull(sum(count) FILTER (WHERE class = 0)) AS negatives",
            "zeroifnull(sum(count) FILTER (WHERE class IS NULL)) AS unrecognised",
            "sort_array(collect_list(stored) FILTER (WHERE class IS NULL)) AS bad_values",
        )
        .withColumn("passes", F.col("unrecognised") == 0)
    )


def preview(df: DataFrame, spec: FeatureSpec, num_rows: int = 5) -> DataFrame:
    """Return the features of the rows with the lowest ids, numbered by ``row_no``. NaN is shown as null."""
    spec = spec.present_in(df.columns)
    features = [
        *map(named, spec.categorical),
        *(number(name).alias(name) for name in spec.numeric),
    ]
    id_col = named(spec.id_column)
    head_df = (
        df.orderBy(id_col)
        .limit(num_rows)
        .select(F.struct(id_col, *features).alias("row"))
    )
    return (
        head_df.select(
            F.posexplode(F.sort_array(F.collect_list("row"))).alias("place", "row")
        )
        .select(F.expr("place + 1 AS row_no"), "row.*")
        .drop(spec.id_column)
    )
