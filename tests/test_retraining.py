from dataclasses import replace

import pytest

from tests.support import collect_by_key
from tidegauge.plans.retraining import retrain_and_compare, retrain_on_drift
from tidegauge.settings import FeatureSpec, ModelSettings, Settings
from tidegauge.sources.artifacts import load_bundle
from tidegauge.sources.baselines import read_baseline

SETTINGS = Settings(
    FeatureSpec(["income"], ["area"], "label"),
    model=ModelSettings(n_estimators=2, max_depth=2),
)


def make_monthly_loans(spark, month, min_income, approval_sql):
    """Generate 1,000 loans, each labelled by the predicate ``approval_sql`` five days after submission."""
    return spark.range(month * 1000, (month + 1) * 1000).selectExpr(
        "id AS request_id",
        "id AS outcome_id",
        "string(id) AS loan_id",
        f"make_timestamp_ntz(2025, {month}, IF(id % 10 = 0, 28, 10), 0, 0, 0) AS submitted_at",
        "submitted_at + INTERVAL 5 DAYS AS recorded_at",
        f"double({min_income} + pmod(hash(id), 100)) AS income",
        "'town' AS area",
        f"int({approval_sql}) AS label",
    )


def test_model_promotion_requires_drift_and_valid_candidate(spark, tmp_path):
    history_df = make_monthly_loans(spark, 1, 0, "income > 50")
    stable_df = make_monthly_loans(spark, 2, 0, "income > 50")
    drifted_df = make_monthly_loans(spark, 3, 500, "income < 530")
    stable_after_drift_df = make_monthly_loans(spark, 4, 500, "income < 530")
    random_labels_df = make_monthly_loans(spark, 5, 900, "hash(id, 1) > 0")
    requests_df = (
        stable_df.union(drifted_df).union(stable_after_drift_df).union(random_labels_df)
    )
    labels_df = requests_df.select("loan_id", "recorded_at", "outcome_id", "label")

    months = sorted(
        retrain_on_drift(
            history_df, requests_df, labels_df, tmp_path, SETTINGS, window_months=1
        ).collect()
    )
    assert [
        (month.model_version, month.drifted_features, month.promoted)
        for month in months
    ] == [
        (1, [], False),
        (1, ["income"], True),
        (2, [], False),
        (2, ["income"], False),
    ]
    assert (
        months[1].train_rows + months[1].test_rows == 900
    ), "decisions of the next month are not known yet"
    assert months[1].candidate_auc > 0.95 > 0.6 > months[1].serving_auc
    assert sorted(path.name for path in tmp_path.glob("version=*")) == [
        "version=1",
        "version=2",
    ]
    assert (
        read_baseline(spark, tmp_path / "version=2" / "baseline.json").first().min_value
        == 500
    )


@pytest.mark.parametrize("bar", [0.75, 1.1])
def test_retrained_model_is_saved_only_if_valid(spark, tmp_path, bar):
    history_df = make_monthly_loans(spark, 1, 0, "income > 50")
    recent_df, test_df = (
        make_monthly_loans(spark, month, 0, "income < 30") for month in (2, 3)
    )
    comparison_df = retrain_and_compare(
        history_df, recent_df, test_df, tmp_path, replace(SETTINGS, min_roc_auc=bar)
    )
    result = collect_by_key(comparison_df, "candidate")
    assert (result["current"]["is_valid"], result["retrained"]["is_valid"]) == (
        False,
        bar < 1,
    )
    if bar < 1:
        assert load_bundle(spark, tmp_path).score(test_df, []).count() == 1000
        assert (tmp_path / "baseline.json").exists()
    else:
        assert not list(tmp_path.iterdir())
