"""Schemas, feature specifications and readers for the lending tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge import storage
from tidegauge.operators.baseline import Baseline
from tidegauge.operators.reshape import ensure_min_partitions
from tidegauge.operators.uploads import UploadLayout, parse_uploads
from tidegauge.settings import FeatureSpec, Settings
from tidegauge.sources.files import read_stream

MODEL_KEYS = ["model_id"]
BATCH_KEYS = ["model_id", "batch_id"]

LOAN_FEATURES = FeatureSpec(
    numeric=(
        "applicant_income",
        "coapplicant_income",
        "loan_amount",
        "loan_amount_term",
        "credit_history",
    ),
    categorical=(
        "gender",
        "married",
        "dependents",
        "education",
        "self_employed",
        "property_area",
    ),
    target="loan_status",
    id_column="loan_id",
    unique_ids=True,
    required=("applicant_income", "loan_amount", "credit_history"),
)
LOAN_SETTINGS = Settings(LOAN_FEATURES)

CREDIT_FEATURES = FeatureSpec(
    numeric=(
        "person_age",
        "person_income",
        "loan_amnt",
        "cb_person_default_on_file",
        "cb_person_cred_hist_length",
        *(f"bureau_{index:02}" for index in range(1, 25)),
    ),
    categorical=("home_ownership", "employer_name", "loan_intent", "loan_grade"),
    target="loan_status",
    id_column="application_id",
)
# Credit applications before this cutoff date are used for training; the rest are scored or checked for drift.
CREDIT_HISTORY_FILTER = "applied_on < DATE '2024-10-01'"

# Maps column names to the header fields of the files that branches upload.
APPLICATION_UPLOAD_LAYOUT = UploadLayout(
    required=("ApplicantIncome", "LoanAmount", "Credit_History"),
    text={
        "loan_id": "Loan_ID",
        "gender": "Gender",
        "married": "Married",
        "dependents": "Dependents",
        "education": "Education",
        "self_employed": "Self_Employed",
        "property_area": "Property_Area",
        "loan_status": "Loan_Status",
    },
    numeric={
        "applicant_income": "ApplicantIncome",
        "coapplicant_income": "CoapplicantIncome",
        "loan_amount": "LoanAmount",
        "loan_amount_term": "Loan_Amount_Term",
        "credit_history": "Credit_History",
    },
)

_APPLICANT_SCHEMA = """
    gender string, married string, dependents string, education string, self_employed string, applicant_income bigint,
    coapplicant_income double, loan_amount double, loan_amount_term double, credit_history double,
    property_area string"""
SCHEMAS = {
    "loan_applications": f"loan_id string, {_APPLICANT_SCHEMA}, loan_status string, branch_id bigint, applied_on date",
    "inference_requests": f"""
        request_id bigint, batch_id bigint, model_id bigint, branch_id bigint, submitted_at timestamp_ntz,
        received_at timestamp_ntz, loan_id string, {_APPLICANT_SCHEMA}, remarks string""",
    "prediction_log": """
        prediction_id bigint, request_id bigint, loan_id string, model_id bigint, scored_at timestamp_ntz,
        probability double""",
    "loan_outcomes": "outcome_id bigint, loan_id string, recorded_at timestamp_ntz, loan_status string",
    "landing_files": "file_id bigint, file_name string, landed_at timestamp_ntz, content string",
    "incident_log": """
        incident_id string, model_id bigint, raised_at timestamp_ntz, batch_sample_size bigint,
        drifted_features array<string>,
        drift_scores array<struct<feature: string, feature_type: string, psi: double, ks_stat: double,
                                  ks_p_value: double, chi2_stat: double, chi2_p_value: double>>""",
    "model_registry": """
        model_id bigint, model_type string, n_estimators int, max_depth int, threshold double,
        trained_at timestamp_ntz, feature_names array<string>, feature_importances array<double>""",
    "baseline_features": """
        model_id bigint, feature string, feature_order int, feature_type string, missing_count bigint,
        mean_value double, std_value double, min_value double, p25 double, p50 double, p75 double, max_value double,
        deciles array<double>, quantiles_100 array<double>,
        frequencies array<struct<category: string, share: double>>""",
    "baseline_files": "baseline_id bigint, branch_id bigint, saved_at timestamp_ntz, content string",
    "branches": "branch_id bigint, branch_name string, region_name string, channel string",
}


def path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return storage.join(data_dir, f"{table_name}.parquet")


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, with its declared schema if it has one."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(path(data_dir, table_name))


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream with its declared schema."""
    return read_stream(spark, path(data_dir, table_name), SCHEMAS[table_name])


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the inference requests, including redelivered duplicates."""
    return table(spark, data_dir, "inference_requests")


def load_parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each uploaded file and return its status, header and rows."""
    return parse_uploads(
        ensure_min_partitions(table(spark, data_dir, "landing_files")),
        APPLICATION_UPLOAD_LAYOUT.required,
    )


def load_model_baselines(spark: SparkSession, data_dir: str) -> Baseline:
    """Load each deployed model's baseline, classifying features by their stored type."""
    return Baseline.by_type(table(spark, data_dir, "baseline_features"), MODEL_KEYS)


def load_model_distributions(spark: SparkSession, data_dir: str) -> Baseline:
    """Load each deployed model's baseline for the features that have deciles or frequencies."""
    return Baseline.by_distribution(
        table(spark, data_dir, "baseline_features"), MODEL_KEYS
    )


def with_branch_attributes(df: DataFrame, data_dir: str, *attributes: str) -> DataFrame:
    """Left join branch attributes, defaulting to 'unknown' for unmatched branches and null values."""
    branches_df = table(df.sparkSession, data_dir, "branches").select(
        "branch_id", *attributes
    )
    filled_columns = {name: F.coalesce(name, F.lit("unknown")) for name in attributes}
    return df.join(branches_df, "branch_id", "left").withColumns(filled_columns)
