"""Parse target values into binary labels and convert probabilities into predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tidegauge.functions.columns import is_numeric_type, number, text

# Accepted values for each class. Matching is case-sensitive and ignores surrounding whitespace.
POSITIVE_LABELS = ("Y", "1")
NEGATIVE_LABELS = ("N", "0")
WHITE_SPACE = " \t\r\n"


def parse_label(field: StructField) -> Column:
    """Parse a string, numeric or boolean target column into 1 or 0, with null for unrecognised values."""
    if is_numeric_type(field.dataType):
        value = number(field.name)
        return F.when(value == 1, 1).when(value == 0, 0)
    raw_label = text(field.name)
    # Try an exact match first: trimming costs far more than comparing, and few labels need it.
    exact_match = F.when(raw_label.isin(*POSITIVE_LABELS), 1).when(
        raw_label.isin(*NEGATIVE_LABELS), 0
    )
    trimmed = F.btrim(raw_label, F.lit(WHITE_SPACE))
    return exact_match.when(trimmed.isin(*POSITIVE_LABELS), 1).when(
        trimmed.isin(*NEGATIVE_LABELS), 0
    )


def parse_label_lenient(field: StructField) -> Column:
    """Map recognised labels to '1' or '0' and pass other values through as strings."""
    return F.coalesce(parse_label(field).cast("string"), text(field.name))


def apply_threshold(probability: Column, threshold: Column | float) -> Column:
    """Return 1 if the probability is at or above the threshold, 0 if it is below, and null if it is missing."""
    return (number(probability) >= threshold).cast("int")
