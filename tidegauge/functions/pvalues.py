"""P-values for the drift tests, which Spark has no built-in functions for.

They are evaluated once per tested group and feature, after Spark has aggregated the rows to a test statistic.
"""

import math
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Samples up to this size use the exact two-sample distribution; larger ones use the one-sample approximation.
EXACT_LIMIT = 10_000
# Path counts grow by up to four digits per lattice row; rescaling at this interval avoids overflowing a double.
ROWS_PER_RESCALE = 32
# Above this exponent, the Dvoretzky-Kiefer-Wolfowitz bound puts the tail probability below double precision.
NEGLIGIBLE_EXPONENT = 40

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def two_sample_tail(gap: int, m: int, n: int) -> float:
    """Return P(D >= gap / (m n)) for tie-free samples of sizes ``m`` and ``n`` (Hodges, 1958).

    Every interleaving of the samples is a lattice path from (0, 0) to (m, n). Paths satisfying ``|i n - j m| < gap``
    are counted row by row, where each row is a cumulative sum of the previous one. The band is symmetric, so the
    counts for the first half of the lattice are reused for the second half.
    """
    m, n = min(m, n), max(m, n)
    centres = np.arange(m // 2 + 1) * n
    starts = np.maximum((centres - gap) // m + 1, 0).tolist()
    stops = ((centres + gap - 1) // m + 1).tolist()
    path_counts = np.zeros(n + 1)
    log_scale = 0.0
    middle_rows = []
    path_counts[0] = 1.0
    for i, (start, stop) in enumerate(zip(starts, stops, strict=True)):
        band = path_counts[start:stop]
        np.add.accumulate(band, out=band)
        if i % ROWS_PER_RESCALE == 0 and band.any():
            log_scale += math.log(band[-1])
            band /= band[-1]
        if i >= (m - 1) // 2:
            path_counts[:start] = 0
            middle_rows.append((path_counts.copy(), log_scale))
    (forward_counts, forward_log_scale), (backward_counts, backward_log_scale) = (
        middle_rows[0],
        middle_rows[-1],
    )
    path_weight = math.exp(
        forward_log_scale + backward_log_scale - math.log(math.comb(m + n, m))
    )
    return max(
        0.0, 1.0 - float(np.sum(forward_counts * backward_counts[::-1])) * path_weight
    )


def one_sample_tail(distance: float, n: int) -> float:
    """Return P(D >= distance) for ``n`` draws from a continuous distribution (Marsaglia, Tsang and Wang, 2003)."""
    k = math.floor(n * distance) + 1
    size, h = 2 * k - 1, k - n * distance
    inverse_factorials = np.cumprod(np.r_[1.0, 1.0 / np.arange(1, size + 1)])
    jumps = np.subtract.outer(np.arange(size), np.arange(size)) + 1
    transitions = (jumps >= 0).astype(float)
    boundary_corrections = h ** np.arange(1, size + 1)
    transitions[:, 0] -= boundary_corrections
    transitions[-1, :] -= boundary_corrections[::-1]
    transitions[-1, 0] += max(0.0, 2 * h - 1) ** size
    transitions *= inverse_factorials[jumps.clip(0)]
    state = np.eye(size)[k - 1]
    for step in range(1, n + 1):
        state = transitions @ state * (step / n)
    return float(np.clip(1.0 - state[k - 1], 0.0, 1.0))


def ks_tail(gap: int, m: int, n: int) -> float:
    """Return the two-sided Kolmogorov-Smirnov p-value for distance ``gap / (m n)``, or 1 if a sample is too small."""
    if min(m, n) < 2 or gap <= 0:
        return 1.0
    distance = gap / (m * n)
    effective_size = m * n / (m + n)
    if 2 * effective_size * distance**2 > NEGLIGIBLE_EXPONENT:
        return 0.0
    if max(m, n) <= EXACT_LIMIT:
        return two_sample_tail(gap, m, n)
    return one_sample_tail(distance, round(effective_size))


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the chi-square upper tail probability using the finite series for integer ``dof``; NaN if ``dof < 1``."""
    if dof < 1:
        return math.nan
    if statistic <= 0 or math.isinf(statistic):
        return float(statistic <= 0)
    half = statistic / 2
    powers = (dof % 2 / 2 + j for j in range(dof // 2))
    series = math.fsum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + (math.erfc(math.sqrt(half)) if dof % 2 else 0.0))


def _map_distinct(tail_fn: Callable[..., float], *columns: pd.Series) -> pd.Series:
    rows = list(zip(*(column.tolist() for column in columns), strict=True))
    p_values = {row: tail_fn(*row) for row in set(rows)}
    return pd.Series([p_values[row] for row in rows], dtype="float64")


@F.pandas_udf(DoubleType())
def _ks_tails(
    gaps: pd.Series, first_sizes: pd.Series, second_sizes: pd.Series
) -> pd.Series:
    return _map_distinct(ks_tail, gaps, first_sizes, second_sizes)


@F.pandas_udf(DoubleType())
def _chi_square_tails(statistics: pd.Series, dofs: pd.Series) -> pd.Series:
    return _map_distinct(chi_square_tail, statistics, dofs)


def ks_p_value(
    gap: Column | str, first_size: Column | str, second_size: Column | str
) -> Column:
    """Return the KS p-value for an exact distance: the integer ``gap`` divided by the product of the sample sizes."""
    return _ks_tails(
        F.zeroifnull(gap), F.zeroifnull(first_size), F.zeroifnull(second_size)
    )


def chi_square_p_value(statistic: Column | str, dof: Column | str) -> Column:
    """Return the p-value of a goodness-of-fit statistic, or null if ``dof`` is null or 0."""
    return _chi_square_tails(F.zeroifnull(statistic), F.zeroifnull(dof))
