"""Histogram bins and quantile samples for comparing data against a numeric baseline."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 10
# A non-increasing edge is replaced by the previous edge plus this increment.
EDGE_STEP = 1e-5
# Number of points to interpolate when a baseline has only a five-number summary.
INTERPOLATION_POINTS = 100


def has_deciles() -> Column:
    """Check whether a baseline row has a non-empty ``deciles`` array."""
    return F.expr("zeroifnull(array_size(deciles)) > 0")


def baseline_edges(num_bins: int = BINS) -> Column:
    """Return the quantile-based bin edges of a baseline row, or null if it has none.

    Use ``deciles`` by default, regardless of its length. If ``num_bins`` is not ten and ``quantiles_100`` is available,
    derive the edges from it instead, interpolating linearly when an edge falls between two quantiles.
    """
    deciles = F.when(has_deciles(), F.col("deciles"))
    if num_bins == BINS:
        return deciles
    lower, upper = (
        f"get(quantiles_100, int(rank div {num_bins}) + {offset})" for offset in (0, 1)
    )
    edge = f"IF(rank % {num_bins} = 0, {lower}, {lower} + ({upper} - {lower}) * (rank % {num_bins}) / {num_bins})"
    ranks = f"array_distinct(transform(sequence(0, {num_bins}), i -> i * (array_size(quantiles_100) - 1)))"
    return F.when(
        F.array_size("quantiles_100") > 0, F.expr(f"transform({ranks}, rank -> {edge})")
    ).otherwise(deciles)


def bin_count(num_bins: int = BINS) -> Column:
    """Return the effective number of bins for a baseline row."""
    return F.coalesce(F.array_size(baseline_edges(num_bins)) - 1, F.lit(num_bins))


def has_open_range(num_bins: int = BINS) -> Column:
    """Check whether a baseline row needs the batch's minimum or maximum to bound its bins."""
    return baseline_edges(num_bins).isNull() & F.expr(
        "min_value IS NULL OR max_value IS NULL"
    )


def bin_edges(num_bins: int = BINS) -> Column:
    """Return increasing bin edges: ``baseline_edges``, or equal-width edges from ``min_value`` to ``max_value``.

    Non-increasing edges are adjusted from left to right, so the adjustments accumulate.
    """
    equal_width = F.expr(f"""
        array_append(transform(sequence(0, {num_bins - 1}), i -> min_value + i * ((max_value - min_value) / {num_bins})),
                     max_value)""")

    def append_increasing_edge(acc: Column, edge: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        return F.array_append(
            acc, F.when(edge <= previous, previous + EDGE_STEP).otherwise(edge)
        )

    raw_edges = F.coalesce(baseline_edges(num_bins), equal_width)
    return F.aggregate(
        raw_edges, F.expr("CAST(array() AS ARRAY<DOUBLE>)"), append_increasing_edge
    )


def bin_number(value: str, edges: str, max_bins: int = BINS) -> Column:
    """Return a value's 1-based bin index: 0 for underflow, the bin count plus one for overflow, and null for null.

    Bins include their lower edge; the last also includes its upper edge. The comparisons are nested as a binary search.
    """

    def build_binary_search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF({value} >= get({edges}, {mid}), {build_binary_search(mid + 1, high)}, {build_binary_search(low, mid)})"

    last_bin = f"array_size({edges}) - 1"
    return F.expr(
        f"""
        CASE WHEN {value} = get({edges}, {last_bin}) THEN {last_bin}
             WHEN {value} IS NOT NULL THEN {build_binary_search(0, max_bins + 1)} END"""
    )


def quantile_sample() -> Column:
    """Return a sorted sample that approximates the baseline distribution for the Kolmogorov-Smirnov test.

    Use ``quantiles_100``, falling back to ``deciles``, then to evenly spaced quantiles linearly interpolated from the
    five-number summary. Missing summary statistics are derived from the preceding ones.
    """
    minimum = "coalesce(min_value, 0D)"
    q1 = f"coalesce(p25, {minimum})"
    median = f"coalesce(p50, ({q1} + {minimum}) / 2)"
    q3 = f"coalesce(p75, {median})"
    maximum = f"coalesce(max_value, {q3})"
    knots = (minimum, q1, median, q3, maximum)
    segments = " ".join(
        f"WHEN x < {(i + 1) / 4}D THEN 4 * ({knots[i + 1]} - {knots[i]}) * (x - {i / 4}D) + {knots[i]}"
        for i in range(4)
    )
    steps = INTERPOLATION_POINTS - 1
    positions = f"transform(sequence(0, {steps - 1}), i -> i * (1D / {steps}))"
    interpolated = (
        f"array_append(transform({positions}, x -> CASE {segments} END), {maximum})"
    )
    return F.expr(
        f"sort_array(filter(coalesce(quantiles_100, deciles, {interpolated}), x -> x < double('NaN')))"
    )
