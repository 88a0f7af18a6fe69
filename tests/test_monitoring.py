import json
import re
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.odd_tables import write_part
from tests.support import collect_by_key, is_close, collect_rows, read_table_rows
from tidegauge.operators.baseline import Baseline
from tidegauge.operators.detection import DriftDetector
from tidegauge.operators.investigation import investigate
from tidegauge.operators.reporting import render_payloads
from tidegauge.operators.reshape import local_table
from tidegauge.operators.sample_drift import EmpiricalBins
from tidegauge.plans import monitoring
from tidegauge.plans.evaluation import log_baseline
from tidegauge.queries import incidents
from tidegauge.queries.catalog import BATCH_KEYS, LOAN_SETTINGS, SCHEMAS, path, table
from tidegauge.settings import DriftSettings, FeatureSpec, Settings
from tidegauge.sources.reports import (
    export_report,
    read_payloads,
    read_report,
    save_payloads,
)

SPEC = FeatureSpec(numeric=["income", "amount"], categorical=["home"])
AUDIT_TABLES = ("payloads", "incidents", "investigations", "reports")
HEADINGS = [
    "## 1. Executive Summary",
    "## 2. Drifted Features Analysis",
    "## 3. Root Cause Analysis",
    "## 4. Performance & Financial Impact",
    "## 5. Recommended Engineering Actions",
]


def make_households(
    spark, size, seed, income=50_000, homes=("RENT",) * 5 + ("MORTGAGE",) * 4 + ("OWN",)
):
    rng = np.random.default_rng(seed)
    columns = (
        rng.normal(income, 10_000, size),
        rng.normal(15_000, 5_000, size),
        rng.choice(homes, size),
    )
    rows = zip(*(column.tolist() for column in columns))
    return spark.createDataFrame(rows, "income double, amount double, home string")


@pytest.fixture(scope="module")
def baseline(spark):
    return Baseline.fit(make_households(spark, 2000, seed=1), SPEC)


@pytest.mark.parametrize(
    ("change", "drifted"),
    [
        ({}, []),
        ({"income": 85_000}, ["income"]),
        ({"homes": ["OWN"] * 9 + ["BOAT"]}, ["home"]),
    ],
)
def test_only_the_changed_feature_drifts(spark, baseline, change, drifted):
    detector = DriftDetector(baseline, SPEC.numeric, SPEC.categorical)
    (incident,) = detector.incidents(
        make_households(spark, 200, seed=2, **change)
    ).collect()
    assert (
        incident.drifted_features,
        incident.has_drift,
        incident.batch_sample_size,
    ) == (drifted, bool(drifted), 200)


def test_out_of_range_batch_scores_with_custom_thresholds(spark, baseline):
    detector = DriftDetector(
        baseline,
        ["income"],
        settings=DriftSettings(psi_threshold=7, p_value_threshold=0),
    )
    (score,) = detector.scores(
        make_households(spark, 20_000, seed=2, income=10**7)
    ).collect()
    assert (round(score.psi, 5), score.ks_stat, score.ks_p_value, score.is_drifted) == (
        6.90875,
        1,
        0,
        False,
    )


def test_ks_p_value_method_switches_at_exact_sample_size_limit(spark, baseline):
    income_df = (
        make_households(spark, 20_001, seed=3, income=52_500)
        .select("income")
        .coalesce(1)
    )
    batches_df = income_df.withColumn(
        "large", F.monotonically_increasing_id() >= 10_000
    )
    scores = collect_by_key(
        DriftDetector(baseline, ["income"], keys=["large"]).scores(batches_df), "large"
    )
    baseline_stats = baseline.numeric.filter("feature = 'income'").first()
    for is_large, batch in brute_force.group_rows(
        batches_df.collect(), "large"
    ).items():
        expected = brute_force.numeric_scores(
            spark, brute_force.non_null_values(batch, "income"), baseline_stats
        )
        assert is_close({name: scores[is_large][name] for name in expected}, expected)


def test_tied_values_inflate_psi_with_deciles_but_not_empirical_bins(spark):
    flags_df = spark.range(1000).selectExpr("int(id % 5 > 0) AS flag")
    detector = DriftDetector(
        Baseline.fit(flags_df, FeatureSpec(["flag"])), ["flag"], tests=False
    )
    assert detector.scores(flags_df).first().psi > 5
    assert EmpiricalBins(flags_df, ["flag"]).scores(flags_df).first().psi == 0


def test_impact_scores_weight_psi_by_normalized_feature_importance(spark):
    scores = [
        {"feature": "income", "psi": 0.28, "ks_stat": 0.35},
        {"feature": "home", "psi": 0.45, "chi2_stat": 25.0},
    ]
    incident_rows = [
        {"model_id": 1, "drifted_features": ["income", "home"], "drift_scores": scores}
    ]
    incident_df = local_table(spark, incident_rows, SCHEMAS["incident_log"])
    model = {
        "model_id": 1,
        "feature_names": ["income", "amount", "home"],
        "feature_importances": [6.0, 3.0, 1.0],
    }

    weighted = investigate(
        incident_df, local_table(spark, [model], SCHEMAS["model_registry"])
    ).first()
    assert [shift.feature for shift in weighted.shifts] == ["home", "income"]
    assert [shift.impact_score for shift in weighted.shifts] == pytest.approx(
        [0.045, 0.168]
    )
    assert (weighted.auc_drop, weighted.severity) == (pytest.approx(0.03195), "HIGH")
    unweighted = investigate(incident_df).first()
    assert (unweighted.weighted_impact, unweighted.auc_drop) == pytest.approx(
        (0.073, 0.015)
    )


def test_detector_keys_must_include_baseline_keys(baseline):
    with pytest.raises(ValueError, match="must include"):
        DriftDetector(
            Baseline(baseline.numeric, baseline.shares, ("model_id",)),
            keys=["batch_id"],
        )


def test_monitors_single_model_from_json_baseline_and_model_directory(
    spark, tmp_path, caplog
):
    make_households(spark, 500, seed=1).write.parquet(str(tmp_path / "train"))
    log_baseline(spark, tmp_path / "train", tmp_path / "baseline.json", FeatureSpec())
    # This category value tries to inject a Markdown heading into the report.
    batch_df = spark.range(200).selectExpr(
        "80000 AS income", r"'OWN\n## 9. Forged' AS home"
    )
    batch_df.write.parquet(str(tmp_path / "batch"))
    training_record = {
        "feature_names": ["income", "amount", "home"],
        "feature_importances": [0.06, 0.93, 0.01],
    }
    (tmp_path / "training_record.json").write_text(json.dumps(training_record))

    paths = tmp_path / "batch", tmp_path / "baseline.json", tmp_path / "out"
    (result,) = monitoring.monitor(
        spark, *paths, Settings(FeatureSpec()), model_path=tmp_path
    ).collect()
    assert "not checked: amount" in caplog.text
    assert (result.ranked_features, result.directions) == (
        ["home", "income"],
        ["shifted", "increased"],
    )
    (payload,) = read_payloads(spark, tmp_path / "out" / "payloads").collect()
    psi = {score.feature: score.psi for score in payload.drift_scores}
    assert result.auc_drop == pytest.approx(
        0.15 * (0.06 * psi["income"] + 0.01 * psi["home"])
    )
    assert re.findall(r"^## .*", result.report_md, re.MULTILINE) == HEADINGS


def test_monitor_resumes_from_saved_incidents_after_failed_investigation(
    spark, odd_tables, tmp_path, monkeypatch
):
    def run_monitor(settings=LOAN_SETTINGS):
        sources = path(odd_tables, "inference_requests"), path(
            odd_tables, "baseline_features"
        )
        return monitoring.monitor(
            spark,
            *sources,
            tmp_path,
            settings,
            BATCH_KEYS,
            path(odd_tables, "model_registry"),
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(monitoring, "as_records", lambda _: 1 / 0)
        run_monitor()
    saved_incidents = collect_by_key(
        spark.read.parquet(str(tmp_path / "incidents")), "incident_id"
    )
    assert (
        collect_by_key(
            read_payloads(spark, tmp_path / "payloads"), "incident_id"
        ).keys()
        == saved_incidents.keys()
    )
    assert all(
        s["psi"] == round(s["psi"], 5)
        for incident in saved_incidents.values()
        for s in incident["drift_scores"]
    )

    monkeypatch.setattr(monitoring, "detect_drift", lambda *_: 1 / 0)
    assert collect_by_key(run_monitor(), "incident_id").keys() == saved_incidents.keys()
    drifted_ids = {
        incident_id
        for incident_id, incident in saved_incidents.items()
        if incident["has_drift"]
    }
    assert set() < drifted_ids < saved_incidents.keys()
    for name in ("investigations", "reports"):
        assert (
            collect_by_key(
                spark.read.parquet(str(tmp_path / name)), "incident_id"
            ).keys()
            == drifted_ids
        )
    with pytest.raises(ZeroDivisionError):
        run_monitor(
            Settings(LOAN_SETTINGS.features, drift=DriftSettings(psi_threshold=0.5))
        )


def test_investigation_tolerates_unusable_model_and_missing_baseline(
    spark, odd_tables, tmp_path
):
    (tmp_path / "registry.parquet").write_text("made-up text in place of Parquet data")
    registry_df = table(spark, odd_tables, "model_registry")
    registry_df.withColumn("feature_importances", F.lit("[0.5]")).write.parquet(
        str(tmp_path / "mistyped")
    )
    registry_df.union(registry_df).write.parquet(str(tmp_path / "doubled"))
    for registry_name in ("registry.parquet", "absent", "mistyped", "doubled"):
        monitoring.investigate_incidents(
            spark,
            path(odd_tables, "incident_log"),
            tmp_path,
            tmp_path / registry_name,
            tmp_path / "absent.json",
        )
        records = collect_by_key(
            spark.read.parquet(str(tmp_path / "investigations")), "incident_id"
        )
        assert len(records) == 150
        for shift in (
            shift for record in records.values() for shift in record["shifts"]
        ):
            assert shift["impact_score"] == round(shift["impact_score"], 4)
            assert shift["impact_score"] == pytest.approx(shift["psi"] / 10, abs=5e-5)


@pytest.mark.parametrize("has_model_id", [True, False])
def test_new_batches_append_to_audit_tables_and_reruns_are_idempotent(
    spark, tmp_path, caplog, has_model_id
):
    make_households(spark, 500, seed=1).write.parquet(str(tmp_path / "train"))
    log_baseline(spark, tmp_path / "train", tmp_path / "baseline.json", FeatureSpec())
    model = {
        "model_id": 7,
        "feature_names": ["income", "home"],
        "feature_importances": [1.0, 3.0],
    }
    write_part(tmp_path, "registry", [model], SCHEMAS["model_registry"])
    for day, income in (("monday", 60_000), ("tuesday", 40_000)):
        batch_df = make_households(spark, 300, seed=1, income=income).select(
            "income", F.lit(7).alias("model_id")
        )
        (batch_df if has_model_id else batch_df.drop("model_id")).write.parquet(
            str(tmp_path / day)
        )

    def run_monitor(day):
        paths = tmp_path / day, tmp_path / "baseline.json", tmp_path / "out"
        (row,) = monitoring.monitor(
            spark, *paths, Settings(FeatureSpec()), (), tmp_path / "registry.parquet"
        ).collect()
        return row

    def list_audit_files():
        return [
            sorted((tmp_path / "out" / name).glob("part-*")) for name in AUDIT_TABLES
        ]

    results = [run_monitor("monday"), run_monitor("tuesday")]
    audit_files = list_audit_files()
    assert [row.directions for row in results] == [["increased"], ["decreased"]]
    assert (
        run_monitor("monday").asDict() == results[0].asDict()
        and list_audit_files() == audit_files
    )
    audit_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name)) for name in AUDIT_TABLES[1:]
    ]
    for audit_df in (read_payloads(spark, tmp_path / "out" / "payloads"), *audit_dfs):
        assert collect_by_key(audit_df, "incident_id").keys() == {
            row.incident_id for row in results
        }
    assert [
        read_report(spark, tmp_path / "out", row.incident_id) for row in results
    ] == [r.report_md for r in results]
    assert audit_dfs[1].first().shifts[0].importance_weight == has_model_id
    assert ("without feature weights" in caplog.text) != has_model_id


def test_reports_are_upserted_by_incident_id(spark, tmp_path):
    for name, sizes in (("first", {"a": 1, "b": 2}), ("second", {"b": 20, "c": 3})):
        incident_rows = [
            {"incident_id": incident_id, "batch_sample_size": size}
            for incident_id, size in sizes.items()
        ]
        write_part(tmp_path, name, incident_rows, SCHEMAS["incident_log"])
        assert (
            monitoring.write_reports(
                spark, tmp_path / f"{name}.parquet", tmp_path
            ).count()
            == 2
        )
    reports_df = spark.read.parquet(str(tmp_path / "reports")).select(
        "incident_id", "batch_sample_size"
    )
    assert sorted(reports_df.collect()) == [("a", 1), ("b", 20), ("c", 3)]


def test_explains_external_payloads_with_optional_data_and_baseline(spark, tmp_path):
    scores = {"income": {"psi": 0.5}, "home": {"type": "categorical", "psi": 0.3}}
    (tmp_path / "in").mkdir()
    for name, drifted in (("loud", ["absent", "home", "income"]), ("calm", [])):
        payload = {
            "incident_id": name,
            "drifted_features": drifted,
            "drift_scores": scores,
        }
        (tmp_path / "in" / f"{name}.json").write_text(json.dumps(payload, indent=2))
    (tmp_path / "baseline.json").write_text('{"features": {"income": {"mean": 50}}}')
    (tmp_path / "batch.csv").write_text("income,home\n70,OWN\n80,RENT\n,\n")

    def explain_shifts(**paths):
        findings_df = monitoring.explain_incidents(
            spark, tmp_path / "in", tmp_path, tmp_path / "no model", **paths
        )
        shifts = collect_by_key(findings_df, "incident_id")["loud"]["shifts"]
        return [
            (s["direction"], s["batch_mean"], s["pct_change"], s["top_category"])
            for s in shifts
        ]

    unknown_shift = ("shifted", None, None, None)
    categorical_shift = ("shifted", None, None, "OWN")
    assert explain_shifts() == [unknown_shift] * 3
    assert explain_shifts(data_path=tmp_path / "batch.csv") == [
        ("shifted", 75, None, None),
        categorical_shift,
        unknown_shift,
    ]
    shifts_with_baseline = explain_shifts(
        data_path=tmp_path / "batch.csv", baseline_path=tmp_path / "baseline.json"
    )
    assert shifts_with_baseline == [
        ("increased", 75, 50, None),
        categorical_shift,
        unknown_shift,
    ]
    assert "increased by 50.0%" in read_report(spark, tmp_path, "loud")
    assert "LOW" in read_report(spark, tmp_path, "calm")


@pytest.mark.parametrize(
    ("stored", "num_bins", "counts"),
    [
        ({"deciles": [0.0, 2.0, 5.0, 9.0]}, 10, [2, 3, 5]),
        (
            {"deciles": [float(edge) for edge in range(-20, 6)]},
            10,
            [0] * 20 + [1, 1, 1, 1, 2],
        ),
        ({"deciles": [4.0]}, 10, []),
        (
            {
                "deciles": [0.0, 1.0],
                "quantiles_100": [percent / 10 for percent in range(101)],
            },
            3,
            [4, 3, 3],
        ),
        ({"min_value": 1.0}, 2, [4, 5]),
    ],
)
def test_psi_uses_custom_bin_edges_bin_count_and_smoothing(
    spark, stored, num_bins, counts
):
    baseline = Baseline.by_type(
        local_table(spark, [{"feature": "id"} | stored], SCHEMAS["baseline_features"])
    )
    detector = DriftDetector(
        baseline,
        ["id"],
        settings=DriftSettings(num_bins=num_bins, smoothing=0.01),
        tests=False,
    )
    score = detector.scores(spark.range(10)).first()
    proportions = [(count / 10, 1 / len(counts)) for count in counts]
    assert score.buckets == len(counts)
    assert score.psi == pytest.approx(
        sum((a - e) * np.log((a + 0.01) / (e + 0.01)) for a, e in proportions)
    )


def test_incident_with_infinite_psi_is_marked_failed_without_blocking_others(
    spark, tmp_path
):
    incident_rows = [
        {
            "incident_id": str(psi),
            "drifted_features": ["x", None],
            "drift_scores": [None, {"feature": "x", "psi": psi}],
        }
        for psi in (0.3, float("inf"))
    ]
    write_part(tmp_path, "log", incident_rows, SCHEMAS["incident_log"])
    monitoring.investigate_incidents(spark, tmp_path / "log.parquet", tmp_path)
    statuses_df = spark.read.parquet(str(tmp_path / "investigations")).select(
        "incident_id", "status"
    )
    assert dict(statuses_df.collect()) == {"0.3": "completed", "inf": "failed"}
    assert (
        monitoring.write_reports(spark, tmp_path / "log.parquet", tmp_path)
        .dropna(subset="report_md")
        .count()
        == 2
    )


def test_every_report_has_five_sections_with_findings(spark, tables):
    findings = collect_by_key(incidents.investigations(spark, tables), "incident_id")
    feature_tables = dict(incidents.feature_tables(spark, tables).collect())
    for report in incidents.reports(spark, tables).collect():
        finding = findings[report.incident_id]
        assert re.findall(r"^## .*", report.report_md, re.MULTILINE) == HEADINGS
        title, summary, shifts, causes, impact, actions = re.split(
            r"^## .*", report.report_md, flags=re.MULTILINE
        )
        assert report.incident_id in title
        assert (
            f"`{report.severity}`" in summary
            and f"`{finding['batch_sample_size']}`" in summary
        )
        assert feature_tables.get(report.incident_id, "No feature") in shifts
        assert re.findall(r"HYP-\d+", causes) == finding["hypothesis_ids"]
        metrics = [float(value) for value in re.findall(r"`(\d+\.\d{4})`", impact)]
        assert metrics[:2] == pytest.approx(
            [finding["auc_drop"], finding["weighted_impact"]], abs=5.1e-5
        )
        assert len(metrics) == 2 + 3 * report.num_drifted
        assert re.findall(r"^\d+", actions, re.MULTILINE) == (
            ["1", "2", "3"] if report.num_drifted else ["1"]
        )


def test_hypothesis_descriptions_include_feature_names(spark, odd_tables):
    for hypothesis in incidents.hypotheses(spark, odd_tables).collect():
        assert (hypothesis.named_features or "") in hypothesis.description


def test_reports_are_deduplicated_and_retrievable_by_incident_id(
    spark, odd_tables, tmp_path
):
    output_dir = tmp_path / "new" / "folder"
    for _ in range(2):
        reports = collect_by_key(
            monitoring.write_reports(
                spark, path(odd_tables, "incident_log"), output_dir
            ),
            "incident_id",
        )
    assert len(reports) == 150
    assert read_report(spark, output_dir, "inc/5") == reports["inc/5"]["report_md"]
    assert (
        export_report(spark, output_dir, "inc/5")
        == f"{output_dir}/markdown/drift_report_inc%2F5.md"
    )
    assert (output_dir / "markdown" / "drift_report_inc%2F5.md").read_text(
        encoding="utf-8"
    ) == reports["inc/5"]["report_md"]
    with pytest.raises(KeyError):
        read_report(spark, output_dir, "unknown")


def test_exported_payloads_match_stored_incidents(spark, tables):
    stored = {
        row["incident_id"]: row for row in read_table_rows(tables, "incident_log")
    }
    exported = collect_by_key(
        incidents.export_incidents_json(spark, tables), "incident_id"
    )
    assert exported.keys() == stored.keys()
    for incident_id, incident in stored.items():
        drifted = incident["drifted_features"] or []
        scores = {}
        for entry in incident["drift_scores"] or []:
            values = {
                name: None if value != value else value for name, value in entry.items()
            }
            name, feature_type = values.pop("feature"), values.pop("feature_type")
            scores.setdefault(
                name, {"type": feature_type, **values, "is_drifted": name in drifted}
            )
        payload = json.loads(exported[incident_id]["payload_json"])
        assert datetime.fromisoformat(payload.pop("timestamp")) == incident[
            "raised_at"
        ].replace(tzinfo=UTC)
        assert exported[incident_id]["num_scores"] == len(scores)
        assert payload == {
            "incident_id": incident_id,
            "drifted_features": drifted,
            "drift_scores": scores,
            "batch_sample_size": incident["batch_sample_size"],
        }


def test_payload_round_trip_preserves_json_and_investigation_results(
    spark, odd_tables, tmp_path
):
    incidents_df = table(spark, odd_tables, "incident_log").distinct()
    saved_payloads = save_payloads(incidents_df, tmp_path).collect()
    reloaded_df = read_payloads(spark, tmp_path / "payloads")
    assert sorted(
        render_payloads(reloaded_df).select("payload_json").collect()
    ) == sorted(saved_payloads)
    expected_df, actual_df = (
        investigate(df).select("incident_id", "shifts").sort("incident_id")
        for df in (incidents_df, reloaded_df)
    )
    assert collect_rows(expected_df) == collect_rows(actual_df)
