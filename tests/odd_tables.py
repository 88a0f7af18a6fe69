"""Small synthetic versions of the lending tables in which nearly every row is an edge case."""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegauge.queries.catalog import LOAN_FEATURES, SCHEMAS

NAN = math.nan
# Includes case, whitespace and Unicode normalization variants. The last two sort differently in UTF-8 and UTF-16.
TEXTS = [
    "Yes",
    "Yes",
    "Yes",
    "No",
    "No",
    "yes",
    " Yes",
    "",
    None,
    "a|b",
    "a.b`c",
    "é",
    "e\u0301",
    "～",
    "😀",
]
STATUSES = [
    "Y",
    "Y",
    "Y",
    "1",
    "N",
    "N",
    "0",
    " Y\t",
    "N\r\n",
    "y",
    "",
    None,
    "Approved",
]
NUMBERS = [0.0, -0.0, -1.0, 1.0, 1.0, 2.5, 10.0, 50.0, 100.0, 100.0, 1e7, None, NAN]
CREDIT_SCHEMA = """
    application_id bigint, applied_on date, person_age int, person_income double, home_ownership string,
    employer_name string, loan_intent string, loan_grade string, loan_amnt decimal(12,2),
    cb_person_default_on_file boolean, cb_person_cred_hist_length int, loan_status int, """ + ", ".join(
    f"bureau_{index:02} double" for index in range(1, 25)
)
HEADER = "Loan_ID,Gender,ApplicantIncome,LoanAmount,Credit_History"
UPLOADS = [
    (
        "plain.csv",
        f"{HEADER}\nL1,Male,100,2.5,1\nL1,Male,100,2.5,1\nL2,NA,N/A,NaN,null\n",
    ),
    (
        "windows.CSV",
        f"\ufeff\r\n{HEADER}\r\n\r\nL3, Male ,  1e3 ,-.5,+1.\r\nL4\r\n \r\n,,,,",
    ),
    (
        "quoted.csv",
        f'{HEADER}\n"L,5","say ""hi""\r\nagain","4,250","","NA"\n""\nL6,5" tall,12k,0x10,inf\n',
    ),
    (
        "reordered.csv",
        'Credit_History,"LoanAmount",Extra,ApplicantIncome,LoanAmount,\n1,2,x,3,4,\n0,1d,7,1_0,5\n',
    ),
    ("header_only.csv", HEADER),
    ("wrong_case.csv", "applicantincome,LoanAmount, Credit_History\n1,2,3\n"),
    ("overlong.csv", f"{HEADER}\nL7,Male,1,2,3,\n"),
    ("cut_off.csv", f'{HEADER}\nL8,"Ma'),
    ("long_field.csv", f'{HEADER}\nL9,"' + 'x""y\n' * 20_000 + '",1,2,3\n'),
    ("empty.csv", ""),
    ("blank.csv", "\ufeff\n\r\n"),
    ("null.csv", None),
    ("notes.txt", f"{HEADER}\nL10,Male,1,2,3\n"),
    ("csv", None),
    ("text.Parquet", f"{HEADER}\nL10,Male,1,2,3\n"),
    ("null.pq", None),
    ("plain.csv", f"{HEADER}\nL11,1,one,2,3\n"),
]
BASELINE_TEXT = json.dumps(
    {
        "num_samples": 3,
        "features": {
            "z.last": {
                "type": "numerical",
                "mean": 1,
                "25%": 0.5,
                "deciles": [1] * 10 + [2.5],
                "missing_count": 0,
            },
            'A "b"': {
                "type": "categorical",
                "frequencies": {"": 0.5, "é": 0.5},
                "unique_categories": 2,
            },
            "LoanAmount": {},
            "Gender": {"type": "categorical", "frequencies": {"Yes": 1}},
        },
    },
    indent=2,
)
BASELINE_DOCUMENTS = [
    BASELINE_TEXT,
    f" \n{BASELINE_TEXT}\n",
    BASELINE_TEXT[:-1],
    BASELINE_TEXT[:40],
    BASELINE_TEXT + " trailing",
    BASELINE_TEXT * 2,
    f"{BASELINE_TEXT},{BASELINE_TEXT}",
    f"[{BASELINE_TEXT}]",
    '{"features": {"ApplicantIncome": {"max": 2}}}',
    '{"num_samples": 5, "features": {}}',
    "{}",
    "{'features': {}}",
    "null",
    "",
    None,
]


def write_edge_case_tables(data_dir, seed=7):
    """Write each table as a directory of three Parquet part files and return the dataset path."""
    rng = random.Random(seed)
    requests = _with_duplicates(
        rng, [_make_request(rng, index) for index in range(400)]
    )
    tables = {
        "loan_applications": [_make_loan(rng, index) for index in range(240)],
        "credit_applications": _with_duplicates(
            rng, [_make_credit_application(rng, index) for index in range(700)]
        ),
        "inference_requests": requests,
        "prediction_log": _with_duplicates(
            rng, [_make_prediction(rng, index, requests) for index in range(500)]
        ),
        "loan_outcomes": _with_duplicates(
            rng, [_make_outcome(rng, index) for index in range(400)]
        ),
        "incident_log": _with_duplicates(
            rng, [_make_incident(rng, index) for index in range(150)]
        ),
        "model_registry": _make_models(),
        "baseline_features": _make_baselines(),
        "landing_files": [
            {
                "file_id": index,
                "file_name": name,
                "landed_at": _random_timestamp(rng),
                "content": content,
            }
            for index, (name, content) in enumerate(UPLOADS)
        ],
        "baseline_files": [
            {
                "baseline_id": index,
                "branch_id": index % 3,
                "saved_at": _random_timestamp(rng),
                "content": content,
            }
            for index, content in enumerate(BASELINE_DOCUMENTS)
        ],
        "branches": [
            {"branch_id": 1, "region_name": "North", "channel": "web"},
            {"branch_id": 2, "region_name": None, "channel": "office"},
            {"branch_id": 3, "region_name": "north", "channel": None},
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_part(
                data_dir / f"{name}.parquet",
                f"part-{part}",
                rows[part::3],
                SCHEMAS.get(name, CREDIT_SCHEMA),
            )
    return str(data_dir)


def write_part(table_dir, name, rows, schema):
    """Write the rows as a single Parquet part file in the table directory."""
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        rows, schema=to_arrow_schema(StructType.fromDDL(schema))
    )
    pq.write_table(table, table_dir / f"{name}.parquet")


def _with_duplicates(rng, rows):
    """Duplicate 10% of the rows and add skew by repeating one row to fill about a third of the table."""
    return rows + rng.sample(rows, len(rows) // 10) + [rows[5]] * (len(rows) // 2)


def _random_timestamp(rng):
    """Return a timestamp around a month boundary or the start of daylight saving time, often exactly at midnight."""
    day = rng.choice([0, 1, 2, 3, 4, 10, 11, 12, 40])
    time_of_day = rng.choice(
        [timedelta(0), timedelta(hours=2.5), timedelta(days=1, microseconds=-1)]
    )
    return datetime(2025, 2, 26) + timedelta(days=day) + time_of_day


def _make_applicant(rng):
    return {
        "applicant_income": rng.choice([None, -1, 0, 9_999_999, *range(10, 101, 5)]),
        "coapplicant_income": rng.choice(NUMBERS),
        "loan_amount": rng.choice([rng.uniform(0, 120), rng.choice(NUMBERS)]),
        "loan_amount_term": rng.choice([360.0, 360.0, None]),
        "credit_history": rng.choice([0.0, 1.0, 1.0, NAN]),
        **{name: rng.choice(TEXTS) for name in LOAN_FEATURES.categorical},
        "education": rng.choice(["Graduate", None]),
        "branch_id": rng.choice([1, 2, 3, 4, None]),
    }


def _make_loan(rng, index):
    metadata = {"loan_id": f"T{index}", "applied_on": date(2024, rng.randint(8, 12), 1)}
    missing_fields = {"credit_history": rng.choice([None, NAN]), "dependents": None}
    return (
        _make_applicant(rng)
        | metadata
        | missing_fields
        | {"loan_status": rng.choice(STATUSES)}
    )


def _make_credit_application(rng, index):
    return {
        "application_id": index,
        "applied_on": rng.choice(
            [date(2024, 9, 30), date(2024, 9, 30), date(2024, 10, 1)]
        ),
        "loan_status": rng.choice([0, 0, 1, 2, None]),
        "person_age": rng.choice([None, 140, *range(20, 30)]),
        "person_income": rng.choice(NUMBERS),
        "loan_amnt": rng.choice([None, Decimal(rng.randrange(10_000)) / 100]),
        "cb_person_default_on_file": rng.choice([True, False, None]),
        "cb_person_cred_hist_length": None,
        "home_ownership": rng.choice(TEXTS),
        "employer_name": rng.choice([None, *[f"Employer {index}"] * 9]),
        "loan_intent": rng.choice(["A", "B"]),
        "loan_grade": None,
        **{f"bureau_{column:02}": rng.choice(NUMBERS) for column in range(1, 22)},
        "bureau_22": 1e8 + rng.randint(-50, 50),
        "bureau_23": rng.choice([0.1, None]),
        "bureau_24": None,
    }


def _random_loan_id(rng):
    return rng.choice(["hot", f"L{rng.randrange(150)}", f"L{rng.randrange(150)}"])


def _make_request(rng, index):
    batch_id = rng.choice([1] * 20 + [2] * 10 + [3, 4, 100 + index])
    submitted = _random_timestamp(rng)
    deadline = datetime.combine(submitted.date(), datetime.min.time()) + timedelta(
        hours=48
    )
    epsilon = timedelta(microseconds=1)
    row = _make_applicant(rng) | {
        "request_id": index,
        "batch_id": batch_id,
        "model_id": rng.choice([1, 1, 2, 3, 9]),
        "loan_id": _random_loan_id(rng),
        "submitted_at": submitted,
        "received_at": (
            submitted - epsilon
            if submitted.month == 4
            else rng.choice([submitted, deadline, deadline + epsilon])
        ),
    }
    return (
        row | {"loan_amount": None, "coapplicant_income": 7.0, "gender": None}
        if batch_id == 2
        else row
    )


def _make_prediction(rng, index, requests):
    request = rng.choice(requests)
    model_id = rng.choice([request["model_id"]] * 4 + [4])
    probability = rng.choice(
        [rng.random(), rng.random(), 0.0, 0.07, 0.29, 0.3, 0.5, 0.57, 1.0, None, NAN]
    )
    return {
        "prediction_id": index,
        "request_id": rng.choice([request["request_id"]] * 9 + [-1]),
        "loan_id": request["loan_id"],
        "model_id": model_id,
        "scored_at": _random_timestamp(rng),
        "probability": 0.5 if model_id == 4 else probability,
    }


def _make_outcome(rng, index):
    return {
        "outcome_id": index,
        "loan_id": _random_loan_id(rng),
        "recorded_at": _random_timestamp(rng),
        "loan_status": rng.choice(STATUSES),
    }


def _make_incident(rng, index):
    features = [
        "loan_amount",
        "Loan_Amount",
        "gender",
        "married",
        "applicant_income",
        'odd "name" 100%s',
    ]

    def make_drift_score():
        fields = ("psi", "ks_stat", "ks_p_value", "chi2_stat", "chi2_p_value")
        values = {
            name: rng.choice(
                [0.0, 0.00005, 0.12345, 0.25, 0.25, 1.00115, 6.9, None, NAN]
            )
            for name in fields
        }
        return {
            "feature": rng.choice(features),
            "feature_type": rng.choice(["numerical", "categorical", None]),
            **values,
        }

    return {
        "incident_id": f"inc/{index}",
        "model_id": rng.choice([1, 1, 2, 3, 5, 9]),
        "raised_at": _random_timestamp(rng),
        "batch_sample_size": rng.choice([None, 12]),
        "drifted_features": rng.choice(
            [None, [], *(rng.choices(features, k=size) for size in (1, 2, 5))]
        ),
        "drift_scores": rng.choice(
            [
                None,
                [],
                *([make_drift_score() for _ in range(size)] for size in (3, 8, 8)),
            ]
        ),
    }


def _make_models():
    columns = ("model_id", "threshold", "feature_names", "feature_importances")
    rows = [
        (1, 0.3, ["loan_amount", "gender_Yes", "married"], [6.0, 3.0, 1.0]),
        (2, None, ["loan_amount", "gender"], [0.0, 0.0]),
        (3, NAN, ["loan_amount", "gender"], [1.0]),
        (4, 0.5, None, [1.0]),
        (5, 1.0, [], []),
    ]
    return [dict(zip(columns, row)) for row in rows]


def _make_baselines():
    def make_categorical_stats(**shares):
        frequencies = [
            {"category": category, "share": share} for category, share in shares.items()
        ]
        return {"feature_type": "categorical", "frequencies": frequencies}

    deciles = [10.0 * step for step in range(11)]
    features = {
        (1, "loan_amount"): {
            "deciles": deciles,
            "quantiles_100": [float(step) for step in range(101)],
            "p50": 50.0,
        },
        (1, "applicant_income"): {
            "feature_type": "numerical",
            "deciles": deciles,
            "mean_value": -40.0,
            "p50": 0.0,
        },
        (1, "credit_history"): {"deciles": [0.0] * 3 + [1.0] * 8, "mean_value": 0.0},
        (1, "coapplicant_income"): {
            "min_value": NAN,
            "p25": 1.5,
            "p75": 40.5,
            "mean_value": NAN,
        },
        (1, "loan_amount_term"): {
            "min_value": 360.0,
            "max_value": 360.0,
            "mean_value": 360.0,
        },
        (1, "gender"): make_categorical_stats(Yes=0.5, No=0.25, Never=0.25),
        (1, "married"): make_categorical_stats(**{"Yes": 0.2, "": 0.2, "é": 0.1}),
        (1, "education"): make_categorical_stats(Graduate=1.0),
        (1, "self_employed"): make_categorical_stats(),
        (1, "property_area"): {"feature_type": "categorical"},
        (1, "Loan_Amount"): {"deciles": deciles},
        (2, "loan_amount"): {
            "min_value": 0.5,
            "p50": 30.25,
            "max_value": 99.5,
            "mean_value": 40.0,
        },
        (2, "applicant_income"): {"max_value": 5.0},
        (2, "coapplicant_income"): {"min_value": 1.0, "quantiles_100": [2.0]},
        (2, "gender"): {
            "feature_type": "numerical",
            "frequencies": [{"category": "Yes", "share": 1.0}],
        },
        (2, "credit_history"): make_categorical_stats(Yes=1.0) | {"deciles": deciles},
        (3, "education"): make_categorical_stats(Graduate=0.99),
    }
    return [
        {
            "model_id": model_id,
            "feature": feature,
            "feature_order": index // 2,
            **statistics,
        }
        for index, ((model_id, feature), statistics) in enumerate(features.items())
    ]
