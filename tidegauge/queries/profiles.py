"""Distribution profiles of the training tables and inference requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge import storage
from tidegauge.functions.columns import period_start
from tidegauge.operators import profiling
from tidegauge.operators.percentiles import DECILES
from tidegauge.operators.preprocessing import Preprocessor
from tidegauge.plans import evaluation
from tidegauge.plans.incremental import update_running_profile
from tidegauge.queries.catalog import (
    BATCH_KEYS,
    CREDIT_FEATURES,
    LOAN_FEATURES,
    path,
    requests,
    table,
    with_branch_attributes,
)
from tidegauge.sources.baselines import BASELINE_FILE
from tidegauge.workspace import scratch_dir

SUMMARY_STAT_COLUMNS = ("mean_value", "std_value", "min_value", "max_value")
# In standardised data, values this close to zero are floating-point rounding error.
FLOAT_TOLERANCE = 1e-9


def log_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the loan profile as a JSON baseline and return the reloaded baseline."""
    baseline_path = storage.join(scratch_dir(spark, "baseline"), BASELINE_FILE)
    baseline_df = evaluation.log_baseline(
        spark, path(data_dir, "loan_applications"), baseline_path, LOAN_FEATURES
    )
    return baseline_df.drop("feature_order")


def by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of the numeric features for each request batch."""
    profile_df = profiling.numeric_profile(
        requests(spark, data_dir), LOAN_FEATURES.numeric, (25, 50, 75), BATCH_KEYS
    )
    quartile_exprs = (
        "percentiles[0] AS p25",
        "percentiles[1] AS p50",
        "percentiles[2] AS p75",
    )
    return profile_df.selectExpr(
        *BATCH_KEYS,
        "feature",
        "n",
        "missing_count",
        *SUMMARY_STAT_COLUMNS,
        *quartile_exprs,
    )


def percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles 0-100 over all requests, with one row per numeric feature and percentile."""
    profile_df = profiling.numeric_profile(
        requests(spark, data_dir), LOAN_FEATURES.numeric
    )
    percentiles_df = profile_df.select(
        "feature", F.posexplode_outer("percentiles").alias("pct", "percentile_value")
    )
    return percentiles_df.withColumn("is_decile", F.col("pct").isin(*DECILES))


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category counts and relative frequencies for the credit table's categorical features."""
    credit_df = table(spark, data_dir, "credit_applications")
    return profiling.category_shares(credit_df, CREDIT_FEATURES.categorical).drop(
        "present"
    )


def wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every credit feature, inferring whether it is numeric or categorical from the schema."""
    credit_df = table(spark, data_dir, "credit_applications")
    spec = profiling.infer_features(
        credit_df, exclude={"application_id", "applied_on", "loan_status"}
    )
    return profiling.profile_table(credit_df, spec).select(
        "feature",
        "feature_type",
        "num_samples",
        "missing_count",
        *SUMMARY_STAT_COLUMNS,
        "deciles",
        "unique_categories",
    )


def prepared_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the preprocessed loan feature matrix, treating both scaled and one-hot columns as numeric."""

    def round_near_zero(value: Column) -> Column:
        return F.when(F.abs(value) <= FLOAT_TOLERANCE, 0.0).otherwise(value)

    loans_df = table(spark, data_dir, "loan_applications")
    preprocessed_df = Preprocessor.fit(loans_df, LOAN_FEATURES).transform(loans_df)
    return profiling.profile_table(
        preprocessed_df, profiling.infer_features(preprocessed_df)
    ).select(
        F.col("feature").alias("column_name"),
        "num_samples",
        *(round_near_zero(F.col(name)).alias(name) for name in SUMMARY_STAT_COLUMNS),
        F.transform("deciles", round_near_zero).alias("deciles"),
    )


def by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline profile of the numeric loan features for each region."""
    loans_df = with_branch_attributes(
        table(spark, data_dir, "loan_applications"), data_dir, "region_name"
    )
    return profiling.numeric_profile(
        loans_df, LOAN_FEATURES.numeric, DECILES, ["region_name"]
    ).selectExpr(
        "region_name",
        "feature",
        "n",
        "missing_count",
        "mean_value",
        "std_value",
        "percentiles AS deciles",
    )


def compute_approximate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the requests in a single pass, using sketches to approximate percentiles and distinct counts."""
    return profiling.approximate_profile(
        requests(spark, data_dir), LOAN_FEATURES.numeric
    )


def running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a stored profile with cumulative statistics for each monthly load of requests.

    Earlier months are backfilled first. The latest month is then merged without rereading their rows.
    """
    requests_df = requests(spark, data_dir).withColumn(
        "month_start", period_start("received_at", "month")
    )
    is_latest_month = F.col("received_at") >= F.lit(
        requests_df.agg(F.max("month_start")).first()[0]
    )
    update_profile = partial(
        update_running_profile, features=LOAN_FEATURES.numeric, load="month_start"
    )
    output_dir = scratch_dir(spark, "profile")
    update_profile(requests_df.filter(~is_latest_month), output_dir=output_dir)
    return update_profile(requests_df.filter(is_latest_month), output_dir=output_dir)
