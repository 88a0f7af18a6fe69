"""Drift incident investigation: ranked shifts, their impact on the model, hypotheses, actions and severity.

An incident is one row with ``incident_id``, ``raised_at``, ``batch_sample_size``, ``drifted_features`` and
``drift_scores``. Its arrays are bounded by the model's feature count, so all findings are computed per row without a
shuffle. No expression here raises on malformed data, so one bad incident cannot fail the job.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.functions.columns import CATEGORICAL, NUMERICAL, number
from tidegauge.operators.joins import lookup
from tidegauge.operators.reshape import has_feature
from tidegauge.operators.shifts import batch_evidence, change_direction, percent_change

logger = logging.getLogger(__name__)

# Heuristic for the ROC-AUC drop: linear in the total impact, with a floor on the impact and a cap on the result.
AUC_DROP_SLOPE = 0.15
MIN_IMPACT = 0.1
MAX_AUC_DROP = 0.25
# Weight of each drifted feature when the model has no usable feature importances.
FALLBACK_WEIGHT = 0.1
# An incident is critical when its drifted feature count or its estimated AUC drop reaches these thresholds.
CRITICAL_FEATURES = 3
CRITICAL_AUC_DROP = 0.10
# Decimal places used to store impact metrics and to compare against CRITICAL_AUC_DROP.
IMPACT_DECIMALS = 4
# Number of top-ranked drifted features listed in each hypothesis.
NAMED_FEATURES = 3

# Hypotheses as (ID, category, description); %s is the placeholder for the top-ranked features.
NO_DRIFT_HYPOTHESIS = (
    "HYP-000",
    "No Significant Drift",
    "Every checked feature is within its drift limits.",
)
POPULATION_SHIFT_HYPOTHESIS = (
    "HYP-001",
    "Macroeconomic & Demographic Shift",
    "The movement in %s may mean that different people are applying, or that their economic situation has changed.",
)
INGESTION_FAULT_HYPOTHESIS = (
    "HYP-002",
    "Data Ingestion Pipeline Anomaly",
    "A change of units, encoding or schema upstream may be distorting %s.",
)
# The recommended actions, in order; %d is the placeholder for the number of drifted features.
DRIFT_ACTIONS = (
    "Audit upstream data ingestion pipeline for unit conversions or missing feature values.",
    "Trigger retraining pipeline on recent customer window containing %d drifted features.",
    "Adjust classification decision probability threshold to mitigate false default risk.",
)
ROUTINE_ACTION = "Continue standard real-time statistical monitoring."

# Defaults for scores missing from an incident.
SCORE_DEFAULTS = {
    "psi": "0D",
    "ks_stat": "0D",
    "ks_p_value": "1D",
    "chi2_stat": "NULL",
    "chi2_p_value": "NULL",
}
# Evidence fields stored by the detector, mapped to the fallback (column, field) for incidents from other sources.
EVIDENCE_FIELDS = {
    "batch_mean": ("_batch", "batch_mean"),
    "baseline_mean": ("_baseline", "mean"),
    "top_category": ("_batch", "top_category"),
    "top_share": ("_batch", "top_share"),
}


def deduplicate_incidents(incidents: DataFrame) -> DataFrame:
    """Deduplicate redelivered incidents by ``incident_id``."""
    return incidents.dropDuplicates(["incident_id"])


def investigate(
    incidents: DataFrame,
    registry: DataFrame | None = None,
    profile: DataFrame | None = None,
    model_key: str = "model_id",
    batch_df: DataFrame | None = None,
    batch_keys: Sequence[str] = (),
) -> DataFrame:
    """Enrich each incident with its investigation findings.

    Adds ``num_drifted``, ``shifts`` (most severe first), ``weighted_impact``, the estimated ``auc_drop``,
    ``severity``, ``hypotheses`` and ``actions``. ``registry`` supplies ``feature_names`` and ``feature_importances``;
    ``profile`` supplies feature types and means. Each is joined on ``model_key``, or assumed to describe a single model
    if it lacks that column. Both are optional, and a model may be missing from either.

    Directions and top categories come from the evidence stored with the incident, falling back to the ``batch_df`` rows
    that match on ``batch_keys``. If neither is available, the direction is ``shifted``. Scores are never recomputed.
    """
    has_evidence = set(
        incidents.schema["drift_scores"].dataType.elementType.fieldNames()
    ) >= set(EVIDENCE_FIELDS)
    enriched = incidents.withColumns(
        {
            "drifted_features": F.expr("coalesce(drifted_features, array())"),
            "batch_sample_size": F.zeroifnull("batch_sample_size"),
        }
    )
    enriched = _with_baseline(
        _with_weights(enriched, registry, model_key), profile, model_key
    )
    enriched = _with_batch_evidence(
        enriched.withColumn("_drifted", _drifted_features()), batch_df, batch_keys
    )
    return (
        enriched.select(
            *incidents.columns,
            F.array_size("drifted_features").alias("num_drifted"),
            _ranked_shifts(has_evidence),
        )
        .withColumn(
            "weighted_impact",
            F.expr("aggregate(shifts, 0D, (total, s) -> total + s.impact_score)"),
        )
        .withColumn(
            "auc_drop",
            F.expr(
                f"least({MAX_AUC_DROP}D, {AUC_DROP_SLOPE}D * greatest({MIN_IMPACT}D, weighted_impact))"
            ),
        )
        .withColumns(
            {
                "severity": severity(),
                "hypotheses": _hypotheses(),
                "actions": _recommended_actions(),
            }
        )
    )


def severity() -> Column:
    """Derive the severity level from ``num_drifted`` and ``auc_drop``."""
    return F.expr(f"""
        CASE WHEN num_drifted >= {CRITICAL_FEATURES} OR round(auc_drop, {IMPACT_DECIMALS}) >= {CRITICAL_AUC_DROP}D
                  THEN 'CRITICAL'
             WHEN num_drifted > 0 THEN 'HIGH'
             ELSE 'LOW' END""")


def explode_shifts(findings: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per incident and drifted feature, with a 1-based ``shift_rank``."""
    exploded = findings.filter("num_drifted > 0").select(
        *keep_cols, F.posexplode_outer("shifts").alias("place", "shift")
    )
    return exploded.select(*keep_cols, F.expr("place + 1 AS shift_rank"), "shift.*")


def actions_or_default() -> Column:
    """Return an incident's recommended actions, defaulting to ``ROUTINE_ACTION`` if it has none."""
    return F.when(F.array_size("actions") > 0, F.col("actions")).otherwise(
        F.array(F.lit(ROUTINE_ACTION))
    )


def as_records(findings: DataFrame) -> DataFrame:
    """Prepare findings for storage by rounding the impact metrics and dropping ``drift_scores``.

    ``status`` is ``failed`` if the scores or weights did not produce a finite impact, and ``completed`` otherwise.
    """

    def round_shift(shift: Column) -> Column:
        for name in ("importance_weight", "impact_score"):
            shift = shift.withField(name, F.round(shift[name], IMPACT_DECIMALS))
        return shift.withField("pct_change", F.round(shift["pct_change"], 2))

    rounded_cols = {
        name: F.round(name, IMPACT_DECIMALS) for name in ("weighted_impact", "auc_drop")
    }
    rounded_cols["shifts"] = F.transform("shifts", round_shift)
    status = F.expr("IF(abs(weighted_impact) < double('inf'), 'completed', 'failed')")
    return findings.drop("drift_scores").withColumns({**rounded_cols, "status": status})


def _with_weights(
    incidents: DataFrame, registry: DataFrame | None, model_key: str
) -> DataFrame:
    if not _can_join_by_model(registry, incidents, model_key, "feature weights"):
        null_weights = F.lit(None).cast(
            "struct<names: array<string>, values: array<double>, total: double>"
        )
        return incidents.withColumn("_weights", null_weights)
    values_sql = (
        "transform(feature_importances, weight -> coalesce(nanvl(weight, NULL), 0D))"
    )
    weights_sql = f"struct(feature_names AS names, {values_sql} AS values, aggregate({values_sql}, 0D, (a, b) -> a + b) AS total)"
    valid_models = registry.filter(
        "array_size(feature_names) = array_size(feature_importances)"
    )
    keys = [model_key] if model_key in registry.columns else []
    return _join_to_incidents(
        incidents,
        valid_models.select(*keys, F.expr(weights_sql).alias("_weights")),
        keys,
    )


def _with_baseline(
    incidents: DataFrame, profile: DataFrame | None, model_key: str
) -> DataFrame:
    if not _can_join_by_model(profile, incidents, model_key, "baselines"):
        return incidents.withColumn(
            "_baseline",
            F.lit(None).cast("map<string, struct<type: string, mean: double>>"),
        )
    keys = [model_key] if model_key in profile.columns else []
    baseline_stats = F.struct(
        F.max("feature_type").alias("type"), F.max(number("mean_value")).alias("mean")
    )
    return _join_to_incidents(
        incidents,
        _collect_feature_map(
            profile.groupBy(*keys, "feature").agg(baseline_stats), keys, "_baseline"
        ),
        keys,
    )


def _with_batch_evidence(
    incidents: DataFrame, batch_df: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    if batch_df is None:
        null_evidence = F.lit(None).cast(
            "map<string, struct<batch_mean: double, top_category: string, top_share: double>>"
        )
        return incidents.withColumn("_batch", null_evidence)
    drifted = (
        incidents.select(F.inline("_drifted"))
        .select("feature", "feature_type")
        .dropna()
        .distinct()
        .collect()
    )
    available = sorted(
        (name, feature_type)
        for name, feature_type in drifted
        if has_feature(batch_df, name)
    )
    numeric, categorical = (
        [name for name, feature_type in available if feature_type == target_type]
        for target_type in (NUMERICAL, CATEGORICAL)
    )
    evidence = batch_evidence(batch_df, numeric, categorical, keys)
    evidence = evidence.select(
        *keys, "feature", F.struct("batch_mean", "top_category", "top_share")
    )
    return _join_to_incidents(
        incidents, _collect_feature_map(evidence, keys, "_batch"), keys
    )


def _can_join_by_model(
    lookup_df: DataFrame | None, incidents: DataFrame, model_key: str, lookup_name: str
) -> bool:
    if lookup_df is not None and model_key in set(lookup_df.columns) - set(
        incidents.columns
    ):
        logger.warning(
            "Investigating without %s, since the incidents have no %s",
            lookup_name,
            model_key,
        )
        return False
    return lookup_df is not None


def _collect_feature_map(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Aggregate ``(*keys, feature, value)`` rows into one feature-to-value map per key."""
    entries = F.collect_list(F.struct("feature", output_col))
    return (
        df.toDF(*keys, "feature", output_col)
        .groupBy(*keys)
        .agg(F.map_from_entries(entries).alias(output_col))
    )


def _join_to_incidents(
    incidents: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        lookup(incidents, lookup_df, keys)
        if keys
        else incidents.withColumn(lookup_df.columns[0], lookup_df.scalar())
    )


def _drifted_features() -> Column:
    """Build an array of drifted features, each with its first matching score entry, type and weight."""
    score_sql = "get(filter(drift_scores, score -> score.feature = name), 0)"
    return F.expr(
        f"""
        transform(drifted_features, (name, place) -> struct(
            name AS feature,
            place + 1 AS entry_no,
            {score_sql} AS score,
            coalesce({score_sql}.feature_type, try_element_at(_baseline, name).type, '{NUMERICAL}') AS feature_type,
            coalesce(get(_weights.values, int(array_position(_weights.names, name)) - 1), 0D) AS weight))"""
    )


def _ranked_shifts(has_evidence: bool) -> Column:
    """Compute each drifted feature's weighted impact; sort by descending PSI and KS statistic, then input order."""
    score_exprs = [
        f"coalesce(nanvl(d.score.{name}, NULL), {default}) AS {name}"
        for name, default in SCORE_DEFAULTS.items()
    ]
    evidence_exprs = [
        f"coalesce({f'd.score.{name}' if has_evidence else 'NULL'}, try_element_at({source}, d.feature).{field}) {name}"
        for name, (source, field) in EVIDENCE_FIELDS.items()
    ]
    shifts = F.expr(
        f"""
        transform(_drifted, d -> struct(
            d.feature AS feature,
            d.entry_no AS entry_no,
            d.feature_type AS feature_type,
            {", ".join(score_exprs + evidence_exprs)},
            d.weight AS importance_weight,
            coalesce(nanvl(d.score.psi, NULL), 0D)
                * IF(_weights.total > 0, d.weight / _weights.total, {FALLBACK_WEIGHT}D) AS impact_score))"""
    )

    def build_sort_struct(shift: Column) -> Column:
        pct_change = percent_change(shift["batch_mean"], shift["baseline_mean"])
        enriched = shift.withField("pct_change", pct_change).withField(
            "direction", change_direction(pct_change)
        )
        return F.struct(
            -shift["psi"], -shift["ks_stat"], shift["entry_no"], enriched.alias("shift")
        )

    return F.sort_array(F.transform(shifts, build_sort_struct))["shift"].alias("shifts")


def _hypotheses() -> Column:
    top_features = F.expr(
        f"IF(num_drifted > 0, array_join(slice(shifts.feature, 1, {NAMED_FEATURES}), ', '), NULL)"
    )

    def build_hypothesis(template: tuple[str, str, str], confidence_sql: str) -> Column:
        hypothesis_id, category, description = template
        return F.struct(
            F.lit(hypothesis_id).alias("hypothesis_id"),
            F.lit(category).alias("category"),
            F.expr(confidence_sql).alias("confidence"),
            top_features.alias("named_features"),
            F.format_string(description, top_features).alias("description"),
        )

    drift_hypotheses = F.array(
        build_hypothesis(
            POPULATION_SHIFT_HYPOTHESIS, "IF(num_drifted > 1, 'HIGH', 'MEDIUM')"
        ),
        build_hypothesis(INGESTION_FAULT_HYPOTHESIS, "'MEDIUM'"),
    )
    return F.when(F.col("num_drifted") > 0, drift_hypotheses).otherwise(
        F.array(build_hypothesis(NO_DRIFT_HYPOTHESIS, "'HIGH'"))
    )


def _recommended_actions() -> Column:
    actions = F.array(
        *(F.format_string(action, "num_drifted") for action in DRIFT_ACTIONS)
    )
    return F.when(F.col("num_drifted") > 0, actions).otherwise(F.array())
