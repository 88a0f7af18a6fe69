"""Running totals and consecutive runs over groups of any size.

A window partitioned by the group keys would sort an entire group in one task. Instead, rows are range-partitioned
into similarly sized slices. Windows run within each slice, and only per-slice totals are combined across slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidegauge.functions.columns import sum_columns
from tidegauge.operators.joins import lookup
from tidegauge.workspace import materialize

SLICE_COLUMN = "_slice"
RUN_BLOCK_SIZE = 65_536


def slice_count(df: DataFrame) -> int:
    """Return the default number of slices: the session's shuffle partition count."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def assign_range_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    num_slices: int | None = None,
) -> DataFrame:
    """Range-partition rows and add a slice ID that is non-decreasing along ``order_by`` within each group.

    Spark samples the partition boundaries, so the result must have a single consumer or be materialized first. Rows
    with equal group and sort keys share a slice, so aggregate them beforehand. Spark may coalesce small slices unless
    ``num_slices`` is given.
    """
    partitioned_df = (
        df.repartitionByRange(num_slices, *keys, *order_by)
        if num_slices
        else df.repartitionByRange(*keys, *order_by)
    )
    return partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id())


def repartition_by_slice(
    sliced_df: DataFrame, num_slices: int | None = None
) -> DataFrame:
    """Put each slice in its own partition for windowing; hash partitioning would give some tasks several slices."""
    return sliced_df.repartitionById(num_slices or slice_count(sliced_df), SLICE_COLUMN)


def sum_preceding(weight: Column | str, window: WindowSpec) -> Column:
    """Sum ``weight`` over the preceding rows of an ordered window, returning 0 for the first row."""
    return F.zeroifnull(
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Extend an ordered window's frame to the whole partition; it is evaluated in the same pass as its running sums."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weights: Sequence[str],
) -> DataFrame:
    """For each non-null weight column ``w``, add its sum over the group's preceding rows and over the whole group.

    The new columns are named ``w_before`` and ``w_total``.
    """
    sliced_df = materialize(assign_range_slices(df, keys, order_by))
    is_single_slice = len(sliced_df.inputFiles()) <= 1
    slice_window = Window.partitionBy(SLICE_COLUMN, *keys).orderBy(*order_by)
    full_window = unbounded_window(slice_window)
    local_totals_df = (
        sliced_df if is_single_slice else repartition_by_slice(sliced_df)
    ).select(
        "*",
        *(
            sum_preceding(weight, slice_window).alias(f"{weight}_before")
            for weight in weights
        ),
        *(
            F.sum(weight).over(full_window).alias(f"{weight}_total")
            for weight in weights
        ),
    )
    if is_single_slice:
        return local_totals_df.drop(SLICE_COLUMN)

    # Safe to broadcast: each boundary splits at most one group, so there are always fewer than 2 * slices rows.
    offsets_df = F.broadcast(_slice_offsets_and_totals(sliced_df, keys, weights))
    return lookup(local_totals_df, offsets_df, [SLICE_COLUMN, *keys]).select(
        *df.columns,
        *(
            F.expr(
                f"{weight}_before + zeroifnull(_{weight}_earlier) AS {weight}_before"
            )
            for weight in weights
        ),
        *(
            F.expr(f"coalesce(_{weight}_overall, {weight}_total) AS {weight}_total")
            for weight in weights
        ),
    )


def _slice_offsets_and_totals(
    sliced_df: DataFrame, keys: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    full_window = unbounded_window(group_window)
    return (
        sliced_df.groupBy(SLICE_COLUMN, *keys)
        .agg(*sum_columns(*weights))
        .select(
            SLICE_COLUMN,
            *keys,
            *(
                sum_preceding(weight, group_window).alias(f"_{weight}_earlier")
                for weight in weights
            ),
            *(
                F.sum(weight).over(full_window).alias(f"_{weight}_overall")
                for weight in weights
            ),
            F.count("*").over(full_window).alias("_slices"),
        )
        .filter("_slices > 1")
    )


def with_group_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``."""
    ranked_df = running_totals(
        df.withColumn("_row", F.lit(1)), keys, order_by, ["_row"]
    )
    return ranked_df.drop("_row").withColumnsRenamed(
        {"_row_before": "position", "_row_total": "group_size"}
    )


def consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position_column: str,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    block_size: int = RUN_BLOCK_SIZE,
) -> DataFrame:
    """Return one row per group and maximal run of consecutive, distinct integer positions (gaps and islands).

    The result has ``run_start``, ``run_length`` and each ``agg_funcs`` column aggregated by its function (sum, min or
    max). Runs are first found within blocks of positions. Only those touching a block boundary, at most two per
    block, are then compared across blocks.
    """
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    block_window = Window.partitionBy(*keys, "_block").orderBy(position_column)
    block_runs_df = (
        df.withColumn(
            "_block",
            F.expr(f"{position_column} - pmod({position_column}, {block_size})"),
        )
        .withColumn("_run", F.col(position_column) - F.row_number().over(block_window))
        .groupBy(*keys, "_block", "_run")
        .agg(
            F.min(position_column).alias("run_start"),
            F.count("*").alias("run_length"),
            *aggregates,
        )
    )
    block_if_interior = F.expr(
        f"IF(run_start > _block AND run_start + run_length < _block + {block_size}, _block, NULL)"
    )
    merge_window = Window.partitionBy(*keys, "_block").orderBy("run_start")
    return (
        block_runs_df.withColumn("_block", block_if_interior)
        .withColumn(
            "_run", F.col("run_start") - sum_preceding("run_length", merge_window)
        )
        .groupBy(*keys, "_block", "_run")
        .agg(
            F.min("run_start").alias("run_start"),
            *sum_columns("run_length"),
            *aggregates,
        )
        .drop("_block", "_run")
    )
