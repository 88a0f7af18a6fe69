"""Dataset splitting and feature preprocessing queries for the application tables."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.operators import splitting
from tidegauge.operators.preprocessing import Preprocessor, with_dense_encoding
from tidegauge.operators.quality import target_label
from tidegauge.operators.reshape import conform_to_schema
from tidegauge.plans import ingest as ingest_jobs
from tidegauge.queries.catalog import (
    CREDIT_FEATURES,
    CREDIT_HISTORY_FILTER,
    LOAN_FEATURES,
    LOAN_SETTINGS,
    path,
    requests,
    table,
)
from tidegauge.settings import Settings, SplitSettings
from tidegauge.sources.artifacts import load_preprocessor, save_preprocessor
from tidegauge.workspace import scratch_dir

logger = logging.getLogger(__name__)

PREPARED_LOAN_SCHEMA = (
    ", ".join(f"{name} double" for name in LOAN_FEATURES.numeric)
    + ", one_hot array<double>"
)
# A compact credit model without a validation set. The interest rate is optional because some extracts omit it.
COMPACT_CREDIT_SETTINGS = Settings(
    replace(
        CREDIT_FEATURES,
        numeric=(
            "person_age",
            "person_income",
            "loan_int_rate",
            "loan_amnt",
            "cb_person_cred_hist_length",
        ),
        categorical=("loan_intent", "home_ownership"),
        required=(
            "person_age",
            "person_income",
            "loan_amnt",
            "loan_intent",
            "cb_person_cred_hist_length",
            "loan_status",
        ),
    ),
    SplitSettings(val_size=0),
)


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stratified train/validation/test splits of the labelled loans, with preprocessing fitted on train."""
    splits_df = ingest_jobs.ingest(
        spark,
        path(data_dir, "loan_applications"),
        scratch_dir(spark, "ingest"),
        LOAN_SETTINGS,
    )
    labelled_df = with_dense_encoding(splits_df).withColumnRenamed(
        "loan_status", "label"
    )
    return conform_to_schema(
        labelled_df, f"loan_id string, split string, label int, {PREPARED_LOAN_SCHEMA}"
    )


def ingest_credit_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the credit applications using the compact feature set and a train/test split."""
    output_dir = scratch_dir(spark, "ingest")
    splits_df = ingest_jobs.ingest(
        spark,
        path(data_dir, "credit_applications"),
        output_dir,
        COMPACT_CREDIT_SETTINGS,
    )
    numeric_cols = [
        name
        for name in COMPACT_CREDIT_SETTINGS.features.numeric
        if name in splits_df.columns
    ]
    scaled = F.array(*numeric_cols).cast("array<double>").alias("scaled")
    label = F.col("loan_status").alias("label")
    return with_dense_encoding(splits_df).select(
        "application_id", "split", label, scaled, "one_hot"
    )


def split_and_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw loans to exact-size stratified splits and return each loan's label and split."""
    output_dir = scratch_dir(spark, "splits")
    shapes_df = ingest_jobs.split_and_save(
        spark, path(data_dir, "loan_applications"), output_dir, LOAN_SETTINGS
    )
    for shape in shapes_df.collect():
        logger.info("Saved %s with %d rows and %d columns", *shape)
    splits_df = ingest_jobs.read_splits(spark, output_dir)
    return splits_df.select(
        "loan_id", target_label(splits_df, "loan_status").alias("label"), "split"
    )


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loans to stratified splits and return each split's row and column counts."""
    output_dir = scratch_dir(spark, "splits")
    return ingest_jobs.split_and_save(
        spark, path(data_dir, "loan_applications"), output_dir, LOAN_SETTINGS
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the unlabelled requests to exact-size splits, treating duplicates as separate rows."""
    return splitting.assign_splits(requests(spark, data_dir).select("request_id"))


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each requested loan to a split by hashing its ID, and count its distinct requests."""
    request_counts_df = (
        requests(spark, data_dir)
        .groupBy("loan_id")
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    return request_counts_df.select(
        "loan_id", splitting.hash_split(F.col("loan_id")).alias("split"), "requests"
    )


def fitted_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan preprocessor's fitted statistics after a save/load round trip."""
    return _saved_loan_preprocessor(spark, data_dir).describe(spark)


def imputed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing loan feature values with the median (numeric) or mode (categorical)."""
    loans_df = table(spark, data_dir, "loan_applications")
    imputed_df = Preprocessor.fit(loans_df, LOAN_FEATURES).impute(loans_df)
    numeric_exprs = [
        f"nanvl(double({name}), NULL) AS {name}" for name in LOAN_FEATURES.numeric
    ]
    return imputed_df.selectExpr(
        "loan_id", *LOAN_FEATURES.categorical, *numeric_exprs, "filled_cells"
    )


def scaled_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credit application's imputed and standardised numeric features as an array."""
    credit_df = table(spark, data_dir, "credit_applications")
    preprocessor = Preprocessor.fit(credit_df, replace(CREDIT_FEATURES, categorical=()))
    scaled_df = preprocessor.transform(
        credit_df.dropDuplicates(["application_id"]), ["application_id"]
    )
    return scaled_df.select(
        "application_id",
        F.array(*preprocessor.features).cast("array<double>").alias("scaled"),
    )


def encoded_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credit application's sparse one-hot encoding, with categories fitted on the historical period."""
    credit_df = table(spark, data_dir, "credit_applications")
    preprocessor = Preprocessor.fit(
        credit_df.filter(CREDIT_HISTORY_FILTER), replace(CREDIT_FEATURES, numeric=())
    )
    deduplicated_df = credit_df.select(
        "application_id", *CREDIT_FEATURES.categorical
    ).distinct()
    return preprocessor.encode_sparse(deduplicated_df, ["application_id"])


def prepared_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the deduplicated requests with the saved loan preprocessor, without refitting it."""
    deduplicated_df = (
        requests(spark, data_dir).select("request_id", *LOAN_FEATURES.names).distinct()
    )
    preprocessed_df = _saved_loan_preprocessor(spark, data_dir).transform(
        deduplicated_df, ["request_id"]
    )
    return conform_to_schema(
        with_dense_encoding(preprocessed_df),
        f"request_id bigint, {PREPARED_LOAN_SCHEMA}",
    )


def _saved_loan_preprocessor(spark: SparkSession, data_dir: str) -> Preprocessor:
    preprocessor_dir = scratch_dir(spark, "preprocessor")
    save_preprocessor(
        spark,
        Preprocessor.fit(table(spark, data_dir, "loan_applications"), LOAN_FEATURES),
        preprocessor_dir,
    )
    return load_preprocessor(spark, preprocessor_dir)
