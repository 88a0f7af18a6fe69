import json

import pytest

from tests import brute_force
from tests.odd_tables import BASELINE_TEXT, write_part
from tests.support import assert_same_rows, collect_rows, read_table_rows
from tidegauge.errors import CorruptSourceError
from tidegauge.operators.baseline import Baseline
from tidegauge.operators.detection import DriftDetector
from tidegauge.operators.profiling import (
    as_baseline_rows,
    baseline_rows,
    infer_features,
)
from tidegauge.plans.monitoring import detect_drift
from tidegauge.queries import loading, preparation, profiles
from tidegauge.settings import FeatureSpec, Settings
from tidegauge.sources.baselines import read_baseline, write_baseline


def test_archived_baselines_match_reference_json_parser(spark, tables):
    loaded = loading.load_archived_baselines(spark, tables)
    expected = [
        dict.fromkeys(loaded.columns) | {"baseline_id": file["baseline_id"]} | row
        for file in read_table_rows(tables, "baseline_files")
        for row in brute_force.baseline_rows(file["content"])
    ]
    assert_same_rows(loaded, expected)


def test_json_baseline_round_trip_and_overwrite(spark, tmp_path):
    rows = [
        ('é"\n', 0.1, True, None),
        ("", 1 / 3, False, None),
        (None, float("nan"), None, None),
    ]
    df = spark.createDataFrame(
        rows, "`a.b` string, x double, flag boolean, empty double"
    )
    profile = baseline_rows(df, infer_features(df))
    path = tmp_path / "new" / "folder" / "baseline.json"

    write_baseline(profile, path)
    document = json.loads(path.read_text(encoding="utf-8"))
    assert document["num_samples"] == 3
    assert list(document["features"]) == ["a.b", "x", "flag"]
    assert set(document["features"]["a.b"]) == {
        "type",
        "frequencies",
        "unique_categories",
        "missing_count",
    }
    assert set(document["features"]["x"]) == {
        "type",
        *brute_force.DOCUMENT_KEYS.values(),
    } - {"frequencies"}
    assert document["features"]["a.b"]["frequencies"] == {"": 0.5, 'é"\n': 0.5}
    saved = as_baseline_rows(read_baseline(spark, path))
    assert collect_rows(saved) == collect_rows(
        profile.orderBy("feature_order", "category")
    )

    write_baseline(profile.filter("feature = 'x'"), path)
    assert [row.feature for row in read_baseline(spark, path).collect()] == ["x"]
    assert [file.name for file in path.parent.iterdir()] == ["baseline.json"]


@pytest.mark.slow
def test_high_cardinality_feature_is_profiled_in_one_row(spark, tmp_path):
    df = spark.range(600_000).selectExpr("string(id) AS gender")
    for table in ("loan_applications", "credit_applications"):
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert [
        row.unique_categories for row in profiles.wide_table(spark, tmp_path).collect()
    ] == [600_000]
    assert profiles.log_baseline(spark, tmp_path).selectExpr(
        "size(frequencies)"
    ).collect() == [(600_000,)]
    assert preparation.fitted_statistics(spark, tmp_path).selectExpr(
        "size(categories)"
    ).collect() == [(600_000,)]


def test_baseline_table_stores_one_row_per_category(spark, tmp_path):
    df = spark.range(1000).selectExpr("string(id) AS name")
    write_baseline(baseline_rows(df, infer_features(df)), tmp_path / "baseline")
    saved = read_baseline(spark, tmp_path / "baseline")
    assert [(row.num_samples, row.share) for row in saved.collect()] == [
        (1000, 0.001)
    ] * 1000
    (score,) = (
        DriftDetector(Baseline.by_type(saved), categorical=["name"])
        .scores(df)
        .collect()
    )
    assert (score.psi, score.dof, score.is_drifted) == (0, 999, False)


def test_per_model_baselines_require_table_format_and_apply_by_model_id(
    spark, tmp_path
):
    df = spark.range(2000).selectExpr(
        "id % 2 AS model_id", "id + 9000 * model_id AS x", "string(model_id) AS kind"
    )
    df.write.parquet(str(tmp_path / "rows"))
    baselines_df = baseline_rows(df, infer_features(df, ["model_id"]), ["model_id"])
    with pytest.raises(ValueError, match="as a table"):
        write_baseline(baselines_df, tmp_path / "baselines.json")

    write_baseline(baselines_df, tmp_path / "baselines")
    incidents = detect_drift(
        spark,
        tmp_path / "rows",
        tmp_path / "baselines",
        tmp_path,
        Settings(FeatureSpec()),
    )
    assert [(len(row.drift_scores), row.has_drift) for row in incidents.collect()] == [
        (2, False)
    ] * 2


# The corrupt file contents are synthetic.
@pytest.mark.parametrize(
    "content", [BASELINE_TEXT[:-3].encode(), b"", b"[1]", b"\xff\xfe"]
)
@pytest.mark.parametrize("name", ["baseline.json", "baseline.parquet"])
def test_read_baseline_raises_on_corrupt_file(spark, tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(CorruptSourceError):
        read_baseline(spark, tmp_path / name)


def test_read_baseline_raises_on_missing_file_or_wrong_schema(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_baseline(spark, tmp_path / "baseline.json")
    write_part(tmp_path, "other", [{"x": 1}], "x int")
    with pytest.raises(CorruptSourceError):
        read_baseline(spark, tmp_path / "other.parquet")
