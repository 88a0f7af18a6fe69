"""Per-model trends aggregated from the history of investigated incidents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import period_start
from tidegauge.operators.ordering import consecutive_runs, with_group_position


def severity_trend(findings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count incidents by severity per group and calendar month, with the maximum estimated AUC drop."""
    return findings.groupBy(
        *keys, period_start("raised_at", "month").alias("month_start")
    ).agg(
        *(
            F.count_if(F.col("severity") == level).alias(level.lower())
            for level in ("CRITICAL", "HIGH", "LOW")
        ),
        F.max("auc_drop").alias("max_auc_drop"),
    )


def feature_history(findings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize drift per group and feature: frequency, date range, max PSI and longest run of consecutive incidents."""
    incidents = findings.select(
        *keys,
        "raised_at",
        "incident_id",
        F.expr(
            "array_distinct(transform(shifts, s -> struct(s.feature AS feature, s.psi AS max_psi))) AS listed"
        ),
    )
    day = F.to_date("raised_at")
    incident_features = with_group_position(
        incidents, keys, ["raised_at", "incident_id"]
    ).select(
        *keys,
        "position",
        "group_size",
        day.alias("first_day"),
        day.alias("last_day"),
        F.inline("listed"),
    )
    run_aggs = {
        "group_size": F.max,
        "first_day": F.min,
        "last_day": F.max,
        "max_psi": F.max,
    }
    return (
        consecutive_runs(incident_features, [*keys, "feature"], "position", run_aggs)
        .groupBy(*keys, "feature")
        .agg(
            F.expr("sum(run_length) AS incidents"),
            F.expr("sum(run_length) / max(group_size) AS incident_share"),
            F.expr("min(first_day) AS first_day"),
            F.expr("max(last_day) AS last_day"),
            F.expr("max(run_length) AS longest_run"),
            F.expr("max(max_psi) AS max_psi"),
        )
    )
