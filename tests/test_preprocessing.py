import math

import pytest

from tests.support import collect_rows
from tidegauge.errors import CorruptSourceError, SchemaError
from tidegauge.operators import joins, preprocessing
from tidegauge.operators.classifier import Classifier
from tidegauge.operators.preprocessing import (
    NumericFit,
    Preprocessor,
    with_dense_encoding,
)
from tidegauge.plans.ingest import ingest
from tidegauge.plans.scoring import score_table
from tidegauge.settings import FeatureSpec, ModelSettings, Settings
from tidegauge.sources.artifacts import (
    load_preprocessor,
    save_classifier,
    save_preprocessor,
)

SPEC = FeatureSpec(
    numeric=["a.b", "constant", "empty", "absent"], categorical=["kind `x`"]
)
SCHEMA = "id int, `a.b` double, constant double, empty double, `kind ``x``` string"


@pytest.fixture
def train(spark):
    rows = [
        (1, 1.0, 0.1, None, "b"),
        (2, 2.0, 0.1, None, "b"),
        (3, 4.0, None, None, "B"),
        (4, 10.0, 0.1, math.nan, "B"),
        (5, math.nan, 0.1, None, ""),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def new_rows(spark):
    return spark.createDataFrame(
        [(6, None, 1.1, 5.0, None), (7, 14.0, None, None, "unseen")], SCHEMA
    )


def test_statistics_are_computed_after_imputation(train):
    preprocessor = Preprocessor.fit(train, SPEC)
    stddev = pytest.approx(math.sqrt(10))
    assert preprocessor.numeric == (
        NumericFit("a.b", 3, 4, stddev),
        NumericFit("constant", 0.1, 0.1, 1),
    )
    assert [(fit.fill, fit.categories) for fit in preprocessor.categorical] == [
        ("B", ["", "B", "b"])
    ]


@pytest.mark.parametrize(
    ("inline", "broadcast"),
    [(256, 10**6), (2, 10**6), (2, 0)],
    ids=["inline", "broadcast", "shuffle"],
)
def test_transform_is_consistent_across_category_lookup_strategies(
    spark, train, new_rows, tmp_path, monkeypatch, inline, broadcast
):
    monkeypatch.setattr(preprocessing, "MAX_INLINE_CATEGORIES", inline)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast)
    save_preprocessor(spark, Preprocessor.fit(train, SPEC), tmp_path)
    loaded = load_preprocessor(spark, tmp_path)
    assert (loaded.vocabulary is None) == (inline == 256)
    assert loaded.describe(spark).filter("fill_text = 'B'").first().categories == [
        "",
        "B",
        "b",
    ]

    vocabulary_df = spark.read.parquet(str(tmp_path / "vocabulary")).select(
        "index", "column_name"
    )
    assert dict(vocabulary_df.collect()) == {
        0: "kind `x`_",
        1: "kind `x`_B",
        2: "kind `x`_b",
    }

    transformed_df = with_dense_encoding(loaded.transform(new_rows, ["id"])).orderBy(
        "id"
    )
    assert transformed_df.columns == ["id", "a.b", "constant", "one_hot"]
    assert [tuple(row) for row in transformed_df.collect()] == [
        (6, pytest.approx((3 - 4) / math.sqrt(10)), 1, [0, 1, 0]),
        (7, pytest.approx(math.sqrt(10)), 0, [0, 0, 0]),
    ]
    assert collect_rows(loaded.encode_sparse(new_rows, ["id"]).orderBy("id")) == [
        {"id": 6, "width": 3, "hot_indexes": [1], "hot_names": ["kind `x`_B"]},
        {"id": 7, "width": 3, "hot_indexes": [], "hot_names": []},
    ]


@pytest.mark.slow
def test_high_cardinality_feature_is_ingested_indexed_and_scored(spark, tmp_path):
    raw_df = spark.range(150_000).selectExpr(
        "id", "string(id) AS employer", "string(id % 2) AS kind", "id % 2 AS y"
    )
    raw_df.write.parquet(str(tmp_path / "raw"))
    spec = FeatureSpec(
        categorical=["employer", "kind"], target="y", id_column="id", unique_ids=True
    )
    saved_df = ingest(spark, tmp_path / "raw", tmp_path, Settings(spec))
    vocab = spark.read.parquet(str(tmp_path / "vocabulary"))
    assert tuple(
        vocab.selectExpr("count(DISTINCT index)", "max_by(column_name, index)").first()
    ) == (105_002, "kind_1")

    stump = ModelSettings("gradient_boosting", n_estimators=1, max_depth=1)
    save_classifier(
        spark,
        Classifier.fit(saved_df.filter("id < 60"), "y", stump, exclude=["id", "split"]),
        tmp_path,
    )
    scores_df = score_table(spark, tmp_path / "raw", tmp_path, tmp_path, ["id"])
    assert scores_df.filter("predicted = id % 2").count() == 150_000


def test_imputes_hundreds_of_features(spark):
    feature_names = [f"x{i}" for i in range(600)]
    preprocessor = Preprocessor(
        tuple(NumericFit(name, 1.0, 0.0, 1.0) for name in feature_names), ()
    )
    all_null_df = spark.range(1).selectExpr(
        *(f"double(NULL) AS {name}" for name in feature_names)
    )
    assert tuple(preprocessor.impute(all_null_df).first()) == (1.0,) * 600 + (600,)


def test_transform_raises_on_missing_feature_column(train):
    with pytest.raises(SchemaError, match="constant"):
        Preprocessor.fit(train, SPEC).transform(train.drop("constant"))


def test_load_preprocessor_raises_on_missing_artifact(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_preprocessor(spark, tmp_path)


# The corrupt records are synthetic test data.
@pytest.mark.parametrize(
    "record",
    ['{"numeric": [', "{}", "[]", '{"numeric": [{"feature": "x"}], "categorical": []}'],
)
def test_load_preprocessor_raises_on_corrupt_artifact(spark, tmp_path, record):
    (tmp_path / "preprocessor.json").write_text(record)
    with pytest.raises(CorruptSourceError):
        load_preprocessor(spark, tmp_path)
