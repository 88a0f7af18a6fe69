"""Population stability index (PSI), which measures the shift between observed and expected bucket proportions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to both proportions inside the logarithm to keep the term finite for empty buckets.
SMOOTHING = 1e-4
# Expected proportion in the chi-square test for a category missing from the baseline.
UNSEEN_SHARE = 1e-4


def psi_term(actual: Column, expected: Column, smoothing: float = SMOOTHING) -> Column:
    """Return one bucket's contribution to the PSI, which is never negative."""
    return (actual - expected) * F.log((actual + smoothing) / (expected + smoothing))


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double, or 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def psi(
    counts: Column, expected_shares: Column, n: Column, smoothing: float = SMOOTHING
) -> Column:
    """Return the PSI of a histogram, or 0 if ``n`` is 0. Values outside all buckets count only towards ``n``."""
    terms = F.zip_with(
        counts,
        expected_shares,
        lambda count, expected: psi_term(count / n, expected, smoothing),
    )
    return F.when(n > 0, array_sum(terms)).otherwise(0.0)


def histogram(bucket: str, buckets: range, weight: str = "1L") -> Column:
    """Build an aggregate expression that returns an array with the total weight of each bucket in ``buckets``."""
    return F.expr(
        "array("
        + ", ".join(f"sum(IF({bucket} = {index}, {weight}, 0L))" for index in buckets)
        + ")"
    )
