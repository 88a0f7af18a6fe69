from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.odd_tables import write_part
from tests.support import collect_by_key, is_close, collect_rows, read_table_rows
from tidegauge.errors import EmptyInputError, SchemaError
from tidegauge.operators import splitting
from tidegauge.operators.splitting import assign_splits, split_sizes
from tidegauge.plans.ingest import ingest, split_and_save, split_path
from tidegauge.queries import preparation
from tidegauge.queries.catalog import LOAN_FEATURES, LOAN_SETTINGS, SCHEMAS, path
from tidegauge.settings import FeatureSpec, Settings, SplitSettings
from tidegauge.sources.artifacts import load_preprocessor


def assert_exact_and_stratified(rows, with_val=True, slack=2):
    n = len(rows)
    n_test = -(-3 * n // 20)
    n_val = -(-3 * (n - n_test) // 17) if with_val else 0
    sizes = +Counter(test=n_test, val=n_val, train=n - n_test - n_val)
    assert Counter(row["split"] for row in rows) == sizes
    label_split_counts = Counter((row.get("label"), row["split"]) for row in rows)
    for stratum, count in Counter(row.get("label") for row in rows).items():
        assert all(
            abs(label_split_counts[stratum, split] - count * size / n) < slack
            for split, size in sizes.items()
        )


@pytest.mark.parametrize(
    ("n", "sizes"), [(614, (93, 92)), (100, (15, 15)), (20, (3, 3)), (1, (1, 0))]
)
def test_split_sizes_round_up_using_exact_arithmetic(n, sizes):
    assert split_sizes(n, SplitSettings()) == sizes


@pytest.mark.parametrize("n", [0, 1, 2, 7, 614, 40_000])
def test_split_sizes_are_exact_for_any_row_count(spark, n):
    df = spark.range(n).withColumn(
        "label", F.expr("CASE WHEN id % 4 = 0 THEN 0 WHEN id % 97 > 0 THEN 1 END")
    )
    assert_exact_and_stratified(
        collect_rows(assign_splits(df, stratum=F.col("label"), unique_key=["id"]))
    )


def test_split_assignment_depends_on_seed_but_not_partitioning_or_id_order(spark):
    def get_assignments(df, seed=42):
        return dict(
            assign_splits(df, SplitSettings(seed=seed), unique_key=["id"]).collect()
        )

    assignments = get_assignments(spark.range(20_000))
    assert assignments == get_assignments(
        spark.range(20_000).orderBy(F.desc("id")).repartition(3)
    )
    assert assignments != get_assignments(spark.range(20_000), seed=43)
    for quartile in range(4):
        n_test = sum(
            assignments[i] == "test"
            for i in range(quartile * 5000, (quartile + 1) * 5000)
        )
        assert n_test == pytest.approx(750, abs=100)


def test_heavily_duplicated_rows_are_distributed_across_splits(spark, monkeypatch):
    monkeypatch.setattr(splitting, "COPIES_PER_TASK", 700)
    df = spark.range(15_000).selectExpr(
        "IF(id < 5000, NULL, id) AS a", "map('k', 1) AS b"
    )
    rows = collect_rows(assign_splits(df))
    assert_exact_and_stratified(rows)
    assert sum(
        row["split"] == "test" for row in rows if row["a"] is None
    ) == pytest.approx(750, abs=100)
    assert sorted(map(repr, rows)) == sorted(
        map(repr, collect_rows(assign_splits(df.repartition(7))))
    )


def test_rows_differing_only_in_null_position_are_distinct(spark):
    df = spark.createDataFrame([("x", None), (None, "x")], "a string, b string")
    assert sorted(row.split for row in assign_splits(df).collect()) == ["test", "val"]


def test_rejects_empty_input_and_duplicate_keys(spark, tmp_path):
    write_part(tmp_path, "empty", [], SCHEMAS["loan_applications"])
    with pytest.raises(EmptyInputError):
        split_and_save(
            spark, tmp_path / "empty.parquet", tmp_path / "out", LOAN_SETTINGS
        )
    with pytest.raises(ValueError, match="not unique"):
        assign_splits(spark.range(50).selectExpr("1 AS id"), unique_key=["id"])


def test_rank_and_count_based_splits_match_for_high_cardinality_strata(
    spark, monkeypatch
):
    df = spark.range(3000).withColumn("label", F.expr("nullif(int(sqrt(id * 4)), 50)"))
    ranked_df = assign_splits(df, stratum=F.col("label"), unique_key=["id"])
    assert_exact_and_stratified(collect_rows(ranked_df))
    monkeypatch.setattr(splitting, "COUNTED_STRATA", 200)
    assert (
        sorted(ranked_df.collect())
        == assign_splits(df, stratum=F.col("label"), unique_key=["id"]).collect()
    )


@pytest.mark.parametrize(
    "shares", [(-0.1, 0.1), (1, 0), (0.1, 1.5), (0.5, 0.5), (float("nan"), 0.1)]
)
def test_rejects_invalid_split_fractions(shares):
    with pytest.raises(ValueError):
        SplitSettings(*shares)


def test_saved_splits_contain_each_loan_once(spark, tables):
    rows = collect_by_key(preparation.split_and_save(spark, tables), "loan_id")
    loans = read_table_rows(tables, "loan_applications")
    labels = {loan["loan_id"]: brute_force.label(loan["loan_status"]) for loan in loans}
    assert {loan_id: row["label"] for loan_id, row in rows.items()} == labels
    assert_exact_and_stratified(list(rows.values()))


def test_random_split_assigns_duplicate_requests_individually(spark, tables):
    rows = collect_rows(preparation.random_split(spark, tables))
    source_rows = read_table_rows(tables, "inference_requests")
    assert Counter(row["request_id"] for row in rows) == Counter(
        row["request_id"] for row in source_rows
    )
    assert_exact_and_stratified(rows)


def test_ingest_fits_preprocessor_on_train_split_only(spark, tables):
    rows = collect_by_key(preparation.ingest(spark, tables), "loan_id")
    source_rows = read_table_rows(tables, "loan_applications")
    loans = [
        loan
        for loan in source_rows
        if brute_force.label(loan["loan_status"]) is not None
    ]
    assert len(rows) == len(loans)
    assert_exact_and_stratified(list(rows.values()))

    train_rows = [loan for loan in loans if rows[loan["loan_id"]]["split"] == "train"]
    transform = brute_force.fit_preprocessor(
        train_rows, LOAN_FEATURES.numeric, LOAN_FEATURES.categorical
    )
    for loan in loans:
        row, (scaled, one_hot) = rows[loan["loan_id"]], transform(loan)
        assert (row["label"], row["one_hot"]) == (
            brute_force.label(loan["loan_status"]),
            one_hot,
        )
        assert all(
            is_close(row[name], scaled.get(name)) for name in LOAN_FEATURES.numeric
        )


def test_train_test_ingest_keeps_duplicates_and_skips_missing_features(spark, tables):
    rows = collect_rows(preparation.ingest_credit_train_test(spark, tables))
    labelled = [
        row
        for row in read_table_rows(tables, "credit_applications")
        if row["loan_status"] in (0, 1)
    ]
    assert Counter(row["application_id"] for row in rows) == Counter(
        row["application_id"] for row in labelled
    )
    assert_exact_and_stratified(rows, with_val=False, slack=1)

    raw_by_id = {row["application_id"]: row for row in labelled}
    numeric_features = [
        "person_age",
        "person_income",
        "loan_amnt",
        "cb_person_cred_hist_length",
    ]
    train_rows = [
        raw_by_id[row["application_id"]] for row in rows if row["split"] == "train"
    ]
    transform = brute_force.fit_preprocessor(
        train_rows, numeric_features, ["loan_intent", "home_ownership"]
    )
    for row in rows:
        scaled, one_hot = transform(raw_by_id[row["application_id"]])
        assert is_close(row["scaled"], list(scaled.values()))
        assert row["one_hot"] == one_hot


def test_splits_are_individually_readable_and_overwritten_on_rerun(
    spark, odd_tables, tmp_path
):
    raw_path = path(odd_tables, "loan_applications")
    shapes = collect_by_key(
        split_and_save(spark, raw_path, tmp_path, LOAN_SETTINGS), "split"
    )
    assert {split: shape["row_count"] for split, shape in shapes.items()} == {
        "train": 168,
        "val": 36,
        "test": 36,
    }
    assert (
        spark.read.parquet(split_path(tmp_path, "val")).schema
        == spark.read.parquet(raw_path).schema
    )

    no_target_settings = Settings(
        FeatureSpec(target="absent"), SplitSettings(test_size=0.2, val_size=0)
    )
    shapes = collect_by_key(
        split_and_save(spark, raw_path, tmp_path, no_target_settings), "split"
    )
    assert {split: shape["row_count"] for split, shape in shapes.items()} == {
        "train": 192,
        "test": 48,
    }


def test_ingest_accepts_feature_subset_without_id_column(spark, tmp_path):
    lines = [f"{1000 * i},{100 + i},1,Male,{'YN'[i % 2]}" for i in range(10)]
    header = "applicant_income,loan_amount,credit_history,gender,Loan_Status"
    (tmp_path / "ten.csv").write_text("\n".join([header, *lines]))
    saved_df = ingest(
        spark,
        tmp_path / "ten.csv",
        tmp_path / "out",
        Settings(LOAN_FEATURES, SplitSettings(0.2, 0)),
    )
    split_label_counts = Counter(
        (row.split, row.loan_status) for row in saved_df.collect()
    )
    assert split_label_counts == {
        ("train", 0): 4,
        ("train", 1): 4,
        ("test", 0): 1,
        ("test", 1): 1,
    }


def test_ingest_quarantines_unlabelled_rows_and_saves_preprocessor(
    spark, odd_tables, tmp_path
):
    saved_df = ingest(
        spark, path(odd_tables, "loan_applications"), tmp_path, LOAN_SETTINGS
    )
    unlabelled_df = spark.read.parquet(str(tmp_path / "unlabelled"))
    assert {row.loan_status for row in unlabelled_df.collect()} == {
        "y",
        "",
        None,
        "Approved",
    }
    assert saved_df.count() + unlabelled_df.count() == 240
    columns_df = load_preprocessor(spark, tmp_path).encoded_columns(spark)
    assert ("gender_a|b", "gender") in columns_df.select(
        "column_name", "feature"
    ).collect()


@pytest.mark.parametrize(
    ("rows", "features", "error"),
    [
        ([], LOAN_FEATURES, EmptyInputError),
        ([{"loan_id": "a", "loan_status": "maybe"}], LOAN_FEATURES, EmptyInputError),
        (
            [{"loan_id": "a", "loan_status": "Y"}],
            replace(LOAN_FEATURES, required=["Loan_Amount"]),
            SchemaError,
        ),
        (
            [{"loan_id": "a", "loan_status": "Y"}],
            replace(LOAN_FEATURES, numeric=["x"], categorical=[]),
            SchemaError,
        ),
    ],
)
def test_ingest_writes_nothing_for_invalid_input(
    spark, tmp_path, rows, features, error
):
    write_part(tmp_path, "raw", rows, SCHEMAS["loan_applications"])
    with pytest.raises(error):
        ingest(spark, tmp_path / "raw.parquet", tmp_path / "out", Settings(features))
    assert not (tmp_path / "out").exists()


def test_splits_are_written_without_sorting(spark, tmp_path):
    raw_path = str(tmp_path / "raw")
    settings = Settings(FeatureSpec(["x"], [], "label", "id", unique_ids=True))
    label_expr = "elt(int(id % 3) + 1, 'Y', ' N', '0') AS label"
    spark.range(1000).selectExpr("id", "double(id) AS x", label_expr).write.parquet(
        raw_path
    )
    original_conf = spark.conf.getAll
    saved_df = ingest(spark, raw_path, tmp_path, settings)
    assert spark.conf.getAll == original_conf
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(10)
    )
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    (write_plan,) = [plan for plan in plans if f"{tmp_path}/splits," in plan]
    assert "WriteFiles" in write_plan and "Sort" not in write_plan
    assert_exact_and_stratified(collect_rows(saved_df))
    assert dict(saved_df.groupBy("label").count().collect()) == {1: 334, 0: 666}
