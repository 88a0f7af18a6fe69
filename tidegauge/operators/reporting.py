"""Render incidents as JSON payloads and their findings as Markdown reports, one row per incident."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tidegauge.operators.investigation import SCORE_DEFAULTS, actions_or_default

REPORT_TEMPLATE = """\
# Drift investigation report: `%1$s`

## 1. Executive Summary

| Item | Value |
|---|---|
| Incident | `%1$s` |
| Raised at | `%2$s` |
| Severity | `%3$s` |
| Rows in the batch | `%4$d` |
| Drifted features | `%5$d` |
| Estimated ROC-AUC drop | `%6$.4f` |

%8$s

## 2. Drifted Features Analysis

%9$s

## 3. Root Cause Analysis

%10$s

## 4. Performance & Financial Impact

- Estimated ROC-AUC drop: `%6$.4f`
- Weighted drift impact: `%7$.4f`

%11$s

## 5. Recommended Engineering Actions

%12$s
"""
DRIFT_SUMMARY = "%d of the features in this batch of %d rows no longer match the baseline. Please review it soon."
NO_DRIFT_SUMMARY = "This batch matches the baseline."

SHIFT_SECTION = """\
| Rank | Feature | Type | Direction | PSI | KS statistic | KS p-value |
|---|---|---|---|---|---|---|
%s

%s"""
SHIFT_ROW = "| #%d | `%s` | `%s` | `%s` | `%.4f` | `%.4f` | `%.4f` |"
MEAN_CHANGED = "its mean %s by %.1f%%, from %.2f in the baseline to %.2f"
MEAN_ONLY = "its mean is %.2f"
TOP_CATEGORY = "its top category is '%s', with %.1f%% of the values"
NO_SHIFTS = "No feature crossed a drift limit."

HYPOTHESIS_TEMPLATE = "### [%s] %s (confidence: `%s`)\n\n%s"

IMPACT_SECTION = """\
| Feature | PSI | Importance weight | Impact |
|---|---|---|---|
%s

While its inputs differ from its training data, the model may approve more loans that fail and reject more that \
would have been repaid."""
IMPACT_ROW = "| `%s` | `%.4f` | `%.4f` | `%.4f` |"
NO_IMPACT = "No feature adds to the impact, so the estimate is at its floor."


def render_reports(findings_df: DataFrame) -> DataFrame:
    """Add ``report_md``, the five-section Markdown report for each investigated incident."""

    def if_drifted(text: Column, fallback: str) -> Column:
        return F.when(F.col("num_drifted") > 0, text).otherwise(fallback)

    def render_hypothesis(hypothesis: Column, _: Column) -> Column:
        return _format_template(
            HYPOTHESIS_TEMPLATE,
            hypothesis,
            "hypothesis_id",
            "category",
            "confidence",
            "description",
        )

    def render_bullet(shift: Column, _: Column) -> Column:
        return F.concat(F.lit("- "), render_shift_summary(shift))

    def render_impact_row(shift: Column, _: Column) -> Column:
        return _format_template(
            IMPACT_ROW, shift, "feature", "psi", "importance_weight", "impact_score"
        )

    report = F.format_string(
        REPORT_TEMPLATE,
        "incident_id",
        _iso_utc(findings_df, "raised_at"),
        "severity",
        "batch_sample_size",
        "num_drifted",
        "auc_drop",
        "weighted_impact",
        if_drifted(
            F.format_string(DRIFT_SUMMARY, "num_drifted", "batch_sample_size"),
            NO_DRIFT_SUMMARY,
        ),
        if_drifted(
            F.format_string(
                SHIFT_SECTION,
                render_shift_table(),
                _render_lines("shifts", render_bullet),
            ),
            NO_SHIFTS,
        ),
        _render_lines("hypotheses", render_hypothesis, "\n\n"),
        if_drifted(
            F.format_string(IMPACT_SECTION, _render_lines("shifts", render_impact_row)),
            NO_IMPACT,
        ),
        _render_lines(
            actions_or_default(),
            lambda action, index: F.format_string("%d. %s", index + 1, action),
        ),
    )
    return findings_df.withColumn("report_md", report)


def render_shift_table() -> Column:
    """Render an incident's ranked ``shifts`` as the body of a Markdown table."""

    def render_row(shift: Column, index: Column) -> Column:
        change = F.when(
            shift["pct_change"].isNotNull(),
            _format_template("(%+.1f%%)", shift, "pct_change"),
        )
        scores = (shift[name] for name in ("psi", "ks_stat", "ks_p_value"))
        direction = F.concat_ws(" ", shift["direction"], change)
        return F.format_string(
            SHIFT_ROW,
            index + 1,
            shift["feature"],
            shift["feature_type"],
            direction,
            *scores,
        )

    return _render_lines("shifts", render_row)


def render_payloads(incidents_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``payload_json``, the serialized incident, and ``num_scores``, its number of scored features.

    The ``keys`` identifying the model and batch are appended after the standard fields.
    Scores are deduplicated by feature, keeping the first. NaN is not valid JSON, so it is written as null.
    """
    scores_sql = ", ".join(
        f"nanvl(s.{name}, NULL) AS {name}" for name in SCORE_DEFAULTS
    )
    scores_by_feature = F.expr(f"""
        map_from_entries(transform(
            filter(coalesce(drift_scores, array()), (s, i) -> array_position(drift_scores.feature, s.feature) = i + 1),
            s -> struct(s.feature, struct(
                s.feature_type AS type, {scores_sql}, array_contains(drifted_features, s.feature) <=> true AS is_drifted))))
        """)
    payload = F.struct(
        "incident_id",
        _iso_utc(incidents_df, "raised_at").alias("timestamp"),
        F.expr("coalesce(drifted_features, array()) AS drifted_features"),
        F.col("_by_feature").alias("drift_scores"),
        "batch_sample_size",
        *keys,
    )
    output_cols = {
        "num_scores": F.size("_by_feature"),
        "payload_json": F.to_json(payload, {"ignoreNullFields": "false"}),
    }
    return (
        incidents_df.withColumn("_by_feature", scores_by_feature)
        .withColumns(output_cols)
        .drop("_by_feature")
    )


def render_shift_summary(shift: Column) -> Column:
    """Summarize a drifted feature in one sentence: its change in mean or its top category, and its PSI."""
    mean_change = F.format_string(
        MEAN_CHANGED,
        shift["direction"],
        F.abs(shift["pct_change"]),
        shift["baseline_mean"],
        shift["batch_mean"],
    )
    # Categories are untrusted input: replace line breaks so they cannot inject Markdown headings or tables.
    category = F.regexp_replace(shift["top_category"], r"\R", " ")
    detail = (
        F.when(shift["pct_change"].isNotNull(), mean_change)
        .when(
            shift["batch_mean"].isNotNull(),
            _format_template(MEAN_ONLY, shift, "batch_mean"),
        )
        .when(
            category.isNotNull(),
            F.format_string(TOP_CATEGORY, category, 100 * shift["top_share"]),
        )
        .otherwise("its distribution has changed")
    )
    return F.format_string(
        "`%s`: %s (PSI %.4f).", shift["feature"], detail, shift["psi"]
    )


def _format_template(template: str, record: Column, *fields: str) -> Column:
    return F.format_string(template, *(record[field] for field in fields))


def _render_lines(
    items: Column | str,
    render: Callable[[Column, Column], Column],
    separator: str = "\n",
) -> Column:
    return F.array_join(F.transform(items, render), separator)


def _iso_utc(df: DataFrame, column: str) -> Column:
    """Format a timestamp as ISO 8601 UTC, regardless of session time zone. Naive timestamps are treated as UTC."""
    timestamp = F.col(column)
    if isinstance(df.schema[column].dataType, TimestampType):
        timestamp = F.expr(
            f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
        )
    return F.concat(F.translate(timestamp.cast("string"), " ", "T"), F.lit("+00:00"))
