"""Helpers for column references, type casting and missing-value checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
)

NUMERICAL = "numerical"
CATEGORICAL = "categorical"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, without treating dots as nested field access."""
    return F.col(quote_identifier(name))


def number(value: Column | str) -> Column:
    """Cast a column to double. True becomes 1; NaN and non-numeric strings become null."""
    if isinstance(value, str):
        return F.expr(f"nanvl(try_cast({quote_identifier(value)} AS DOUBLE), NULL)")
    return F.nanvl(value.try_cast("double"), F.lit(None))


def text(name: str) -> Column:
    """Cast a column to string, the type used to compare categories."""
    return F.expr(f"CAST({quote_identifier(name)} AS STRING)")


def is_numeric_type(data_type: DataType) -> bool:
    """Check whether a data type is profiled as numerical rather than categorical."""
    return isinstance(data_type, NumericType | BooleanType)


def is_missing(field: StructField) -> Column:
    """Return true for null, and for NaN in a floating-point column."""
    name = quote_identifier(field.name)
    is_float = isinstance(field.dataType, DoubleType | FloatType)
    return F.expr(f"{name} IS NULL OR isnan({name})" if is_float else f"{name} IS NULL")


def count_true(conditions: Sequence[Column]) -> Column:
    """Count the true conditions in a row. Conditions must be non-null.

    The sum is built as a balanced tree to avoid deep nesting with hundreds of conditions.
    """
    if len(conditions) < 2:
        return conditions[0].cast("int") if conditions else F.lit(0)
    mid = len(conditions) // 2
    return count_true(conditions[:mid]) + count_true(conditions[mid:])


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [
        F.expr(f"sum({quote_identifier(name)}) AS {quote_identifier(name)}")
        for name in names
    ]


def period_start(timestamp_col: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first date of its ``week``, ``month``, ``quarter`` or ``year``."""
    return F.trunc(F.to_date(timestamp_col), period)


def in_months(timestamp_col: str, start_date: Column, months: int) -> Column:
    """Check whether a timestamp is within ``months`` months from ``start_date``, using a range for file skipping."""
    return (named(timestamp_col) >= start_date) & (
        named(timestamp_col) < F.add_months(start_date, months)
    )
