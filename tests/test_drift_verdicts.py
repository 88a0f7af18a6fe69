"""Compare the queries that use p-values with a per-batch reference implementation in plain Python."""

import statistics
from functools import cache

from tests import brute_force
from tests.odd_tables import write_part
from tests.support import assert_same_rows, collect_by_key, read_table_rows
from tidegauge.queries import drift, evaluation, incidents, loading, streams
from tidegauge.queries.catalog import (
    APPLICATION_UPLOAD_LAYOUT,
    LOAN_FEATURES,
    SCHEMAS,
    table,
)


@cache
def expected_batches(spark, tables):
    """Return (keys, rows, feature scores) for each batch, with the scores in baseline order."""
    baseline_rows = sorted(
        read_table_rows(tables, "baseline_features"),
        key=lambda row: (row["feature_order"], row["feature"]),
    )
    baselines = brute_force.group_rows(baseline_rows, "model_id")
    batches = []
    for key, rows in brute_force.group_rows(
        read_table_rows(tables, "inference_requests"), "model_id", "batch_id"
    ).items():
        scores = [
            score
            for baseline in baselines[key[0]]
            if (score := _score_feature(spark, rows, baseline))
        ]
        batches.append(({"model_id": key[0], "batch_id": key[1]}, rows, scores))
    return batches


def _score_feature(spark, rows, baseline):
    name = baseline["feature"]
    feature_type = baseline["feature_type"] or "numerical"
    direction = "shifted"
    if feature_type == "numerical" and name in LOAN_FEATURES.numeric:
        values = brute_force.non_null_values(rows, name)
        scores = brute_force.numeric_scores(spark, values, baseline)
        if values and baseline["mean_value"]:
            direction = (
                "increased"
                if statistics.mean(values) > baseline["mean_value"]
                else "decreased"
            )
    elif feature_type == "categorical" and name in LOAN_FEATURES.categorical:
        scores = brute_force.categorical_scores(
            spark, brute_force.non_null_values(rows, name), baseline
        )
    else:
        return None
    p_value = brute_force.first_non_null(
        scores["ks_p_value"], scores["chi2_p_value"], 1
    )
    verdict = {
        "is_drifted": scores["psi"] > 0.2 or p_value < 0.05,
        "direction": direction,
    }
    return {"feature": name, "feature_type": feature_type} | scores | verdict


def _round_p_value(p_value):
    return None if p_value is None else round(p_value, 5)


def _rank_drifted_features(scores):
    drifted = [score for score in scores if score["is_drifted"]]
    return sorted(
        drifted,
        key=lambda score: (-round(score["psi"], 5), -round(score["ks_stat"] or 0, 5)),
    )


def _auc_drop(tables, model_id, ranked_scores):
    weights = {}
    for model in read_table_rows(tables, "model_registry"):
        names = model["feature_names"] or []
        importances = model["feature_importances"] or []
        if model["model_id"] == model_id and len(names) == len(importances):
            weights = dict(zip(names, importances))
    total = sum(weights.values())
    impact = sum(
        round(s["psi"], 5) * (weights.get(s["feature"], 0) / total if total else 0.1)
        for s in ranked_scores
    )
    return min(0.25, 0.15 * max(0.1, impact))


def _expected_verdicts(spark, tables):
    return [
        keys
        | {"batch_sample_size": len(rows), "features_scored": len(scores)}
        | {
            "drifted_features": [s["feature"] for s in scores if s["is_drifted"]],
            "has_drift": bool(_rank_drifted_features(scores)),
        }
        for keys, rows, scores in expected_batches(spark, tables)
    ]


def _frequencies_to_rows(frequencies):
    return [
        {"category": category, "share": share}
        for category, share in (frequencies or {}).items()
    ]


def _parse_archived_baselines(tables):
    """Return (file, features) for each valid archived baseline, oldest first."""
    files = sorted(
        read_table_rows(tables, "baseline_files"),
        key=lambda file: (file["saved_at"], file["baseline_id"]),
    )
    parsed = [(file, brute_force.baseline_rows(file["content"])) for file in files]
    return [
        (file, features) for file, features in parsed if features[0]["status"] == "ok"
    ]


def test_feature_scores(spark, tables):
    expected = [
        keys
        | {name: value for name, value in score.items() if name != "direction"}
        | {name: _round_p_value(score[name]) for name in ("ks_p_value", "chi2_p_value")}
        for keys, _, scores in expected_batches(spark, tables)
        for score in scores
    ]
    assert_same_rows(drift.compute_feature_drift_scores(spark, tables), expected)


def test_ks_test(spark, tables):
    expected = [
        keys
        | {
            "feature": score["feature"],
            "n": len(brute_force.non_null_values(rows, score["feature"])),
        }
        | {"ks_stat": score["ks_stat"], "p_value": _round_p_value(score["ks_p_value"])}
        for keys, rows, scores in expected_batches(spark, tables)
        for score in scores
        if score["feature_type"] == "numerical"
    ]
    assert_same_rows(drift.ks_test(spark, tables), expected)


def test_chi_square_p_values(spark, tables):
    expected = [
        keys
        | {
            "feature": score["feature"],
            "p_value": _round_p_value(score["chi2_p_value"]),
        }
        for keys, _, scores in expected_batches(spark, tables)
        for score in scores
        if score["feature_type"] == "categorical"
    ]
    assert_same_rows(
        drift.chi_square_test(spark, tables).drop("n", "chi2_stat", "dof"), expected
    )


def test_detection_creates_one_incident_per_batch(spark, tables):
    incidents_df = drift.run_drift_detection(spark, tables)
    assert_same_rows(
        incidents_df.drop("incident_id"), _expected_verdicts(spark, tables)
    )
    assert all(
        incident_id.startswith("inc_")
        for incident_id in collect_by_key(incidents_df, "incident_id")
    )


def test_streaming_verdicts_match_batch_verdicts(spark, tables):
    expected = _expected_verdicts(spark, tables)
    for verdict in expected:
        del verdict["features_scored"]
    assert_same_rows(streams.run_drift_monitor(spark, tables), expected)


def test_monitor_investigates_exactly_the_drifted_batches(spark, tables):
    expected = []
    for keys, rows, scores in expected_batches(spark, tables):
        ranked_scores = _rank_drifted_features(scores)
        auc_drop = _auc_drop(tables, keys["model_id"], ranked_scores)
        severity = (
            "CRITICAL"
            if len(ranked_scores) >= 3 or round(auc_drop, 4) >= 0.1
            else "HIGH"
        )
        expected.append(
            keys
            | {
                "batch_sample_size": len(rows),
                "ranked_features": [score["feature"] for score in ranked_scores],
            }
            | {"directions": [score["direction"] for score in ranked_scores]}
            | {
                "auc_drop": auc_drop if ranked_scores else None,
                "severity": severity if ranked_scores else None,
            }
        )
    batches_df = drift.run_drift_monitoring(spark, tables)
    assert_same_rows(batches_df.drop("report_md"), expected)
    for batch in batches_df.collect():
        assert (batch.report_md is None) == (not batch.ranked_features)
        for rank, (feature, direction) in enumerate(
            zip(batch.ranked_features, batch.directions), 1
        ):
            assert f"| #{rank} | `{feature}` |" in batch.report_md
            if feature in LOAN_FEATURES.categorical:
                assert f"`{feature}`: its top category is" in batch.report_md
            elif direction != "shifted":
                assert f"`{feature}`: its mean {direction} by" in batch.report_md


def test_drift_versus_performance(spark, tables):
    labels = brute_force.get_latest_labels(read_table_rows(tables, "loan_outcomes"))
    predictions = {
        row["prediction_id"]: row for row in read_table_rows(tables, "prediction_log")
    }.values()
    labeled_rows = [
        row
        for row in predictions
        if row["probability"] is not None and labels.get(row["loan_id"]) is not None
    ]
    rows_by_model = brute_force.group_rows(labeled_rows, "model_id")

    def compute_auc(rows):
        return brute_force.roc_auc(
            [(labels[row["loan_id"]], row["probability"]) for row in rows]
        )

    expected = []
    for keys, rows, scores in expected_batches(spark, tables):
        if ranked_scores := _rank_drifted_features(scores):
            request_ids, model_rows = {
                row["request_id"] for row in rows
            }, rows_by_model[keys["model_id"]]
            batch_rows = [row for row in model_rows if row["request_id"] in request_ids]
            metrics = {
                "n": len(batch_rows),
                "roc_auc": compute_auc(batch_rows),
                "model_auc": compute_auc(model_rows),
            }
            expected.append(
                keys
                | {"auc_drop": _auc_drop(tables, keys["model_id"], ranked_scores)}
                | metrics
            )
    assert_same_rows(evaluation.compare_drift_to_performance(spark, tables), expected)


def test_saved_payload_shifts_match_monitoring_results(spark, tables):
    keys = ("model_id", "batch_id", "feature")
    shifts_by_key = collect_by_key(
        drift.numeric_shifts(spark, tables), *keys
    ) | collect_by_key(drift.categorical_shifts(spark, tables), *keys)
    expected = []
    for batch_keys, _, scores in expected_batches(spark, tables):
        for rank, score in enumerate(
            ranked_scores := _rank_drifted_features(scores), 1
        ):
            shift = shifts_by_key[
                batch_keys["model_id"], batch_keys["batch_id"], score["feature"]
            ]
            expected.append(
                batch_keys
                | {
                    "feature": score["feature"],
                    "shift_rank": rank,
                    "psi": _round_p_value(score["psi"]),
                }
                | {"direction": score["direction"]}
                | {
                    name: shift.get(name)
                    for name in ("batch_mean", "pct_change", "top_category", "top_pct")
                }
                | {"auc_drop": _auc_drop(tables, batch_keys["model_id"], ranked_scores)}
            )
    shifts_df = incidents.investigate_payload_shifts(spark, tables)
    assert_same_rows(shifts_df.drop("impact_score", "summary"), expected)
    assert all(
        f"`{row.feature}`" in row.summary and "PSI" in row.summary
        for row in shifts_df.collect()
    )


def test_every_accepted_upload_is_checked_for_drift(spark, tables):
    accepted_df = (
        loading.load_uploaded_files(spark, tables)
        .where("status = 'ok'")
        .select("file_id", "row_count")
    )
    assert sorted(
        row[:2] for row in drift.detect_upload_drift(spark, tables).collect()
    ) == sorted(accepted_df.collect())


def test_upload_is_flagged_only_if_it_drifts_from_training_data(
    spark, medium_tables, tmp_path
):
    column_to_field = {
        **APPLICATION_UPLOAD_LAYOUT.text,
        **APPLICATION_UPLOAD_LAYOUT.numeric,
    }
    loans_df = table(spark, medium_tables, "loan_applications")
    loans_df.write.parquet(str(tmp_path / "loan_applications.parquet"))
    sample_pdf = (
        loans_df.select(*column_to_field)
        .toDF(*column_to_field.values())
        .toPandas()
        .sample(1000, random_state=1)
    )
    upload_pdfs = [
        sample_pdf,
        sample_pdf[:8],
        sample_pdf[:0],
        sample_pdf.assign(LoanAmount=sample_pdf.LoanAmount * 2, Married="Widowed"),
    ]
    uploads = [
        {"file_id": i, "file_name": "a.csv", "content": pdf.to_csv(index=False)}
        for i, pdf in enumerate(upload_pdfs)
    ]
    write_part(tmp_path, "landing_files", uploads, SCHEMAS["landing_files"])
    verdicts = [
        row[2:] for row in sorted(drift.detect_upload_drift(spark, tmp_path).collect())
    ]
    assert verdicts == [([], False)] * 3 + [(["loan_amount", "married"], True)]


def test_each_branch_is_scored_against_its_latest_valid_baseline(spark, tables):
    field_to_column = {
        field: name
        for name, field in {
            **APPLICATION_UPLOAD_LAYOUT.text,
            **APPLICATION_UPLOAD_LAYOUT.numeric,
        }.items()
    }
    latest_baselines = {
        file["branch_id"]: features
        for file, features in _parse_archived_baselines(tables)
        if file["branch_id"] is not None
    }
    expected = []
    for branch_id, rows in brute_force.group_rows(
        read_table_rows(tables, "inference_requests"), "branch_id"
    ).items():
        for baseline in latest_baselines.get(branch_id, []):
            name = field_to_column.get(baseline["feature"], baseline["feature"])
            normalized_baseline = baseline | {
                "feature": name,
                "frequencies": _frequencies_to_rows(baseline["frequencies"]),
            }
            if score := _score_feature(spark, rows, normalized_baseline):
                base_row = {
                    "branch_id": branch_id,
                    "feature": name,
                    "n": len(brute_force.non_null_values(rows, name)),
                }
                expected.append(
                    base_row | {"psi": score["psi"], "is_drifted": score["psi"] > 0.2}
                )
        if not any(row["branch_id"] == branch_id for row in expected):
            expected.append(
                {"branch_id": branch_id} | dict.fromkeys(drift.DRIFT_RESULT_COLUMNS)
            )
    assert {row["feature"] is None for row in expected} == {True, False}
    assert_same_rows(drift.score_drift_by_branch(spark, tables), expected)


def test_archived_baseline_bin_edges_and_quantile_samples(spark, tables):
    expected = [
        {"baseline_id": file["baseline_id"], "feature": row["feature"]}
        | {
            "edges": brute_force.bin_edges(row),
            "sample": brute_force.quantile_sample(row),
        }
        for file, features in _parse_archived_baselines(tables)
        for row in features
        if row["feature_type"] == "numerical"
    ]
    assert_same_rows(drift.get_archived_baseline_bins(spark, tables), expected)
