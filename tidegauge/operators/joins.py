"""Join helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import quote_identifier

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def lookup(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a dimension table with at most one row per key; null keys match, as they do in ``groupBy``.

    The null-safe condition also forces a separate shuffle on each side. A plain join would reuse the partitioning
    of an aggregated ``dimension``, preventing adaptive query execution (AQE) from splitting a skewed partition.
    """
    aliases = {key: f"_lookup_{index}" for index, key in enumerate(on)}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return facts.join(
        dimension.withColumnsRenamed(aliases), F.expr(condition), how
    ).drop(*aliases.values())


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the table's measured size is within the limit; larger tables use a shuffle join."""
    return F.broadcast(df) if size_bytes <= BROADCAST_LIMIT_BYTES else df
