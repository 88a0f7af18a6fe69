"""Brute-force, in-memory reference implementations of the statistics, used to verify the Spark operators."""

import json
import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import numpy as np

DOCUMENT_KEYS = {
    "missing_count": "missing_count",
    "mean_value": "mean",
    "std_value": "std",
    "min_value": "min",
    "p25": "25%",
    "p50": "50%",
    "p75": "75%",
    "max_value": "max",
    "deciles": "deciles",
    "quantiles_100": "quantiles_100",
    "frequencies": "frequencies",
}


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return groups


def non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def first_non_null(*values):
    return next(value for value in values if value is not None)


def label(status):
    return {"Y": 1, "1": 1, "N": 0, "0": 0}.get(str(status).strip())


def get_latest_labels(outcomes):
    sorted_outcomes = sorted(
        outcomes, key=lambda row: (row["recorded_at"], row["outcome_id"])
    )
    return {row["loan_id"]: label(row["loan_status"]) for row in sorted_outcomes}


def roc_auc(pairs):
    """Compute ROC AUC from (label, probability) pairs."""
    positives = [probability for y_true, probability in pairs if y_true == 1]
    negatives = sorted(probability for y_true, probability in pairs if y_true == 0)
    if not positives or not negatives:
        return None
    twice_u_statistic = sum(
        bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives
    )
    return twice_u_statistic / (2 * len(positives) * len(negatives))


def fit_preprocessor(train_rows, numeric_columns, categorical_columns):
    """Fit scalers and encoders, and return a function mapping a raw row to (scaled values by name, one-hot list)."""
    scalers, encoders = {}, {}
    for name in numeric_columns:
        if values := [float(value) for value in non_null_values(train_rows, name)]:
            median = statistics.median(values)
            imputed = values + [median] * (len(train_rows) - len(values))
            scalers[name] = (
                median,
                statistics.mean(imputed),
                statistics.pstdev(imputed) or 1,
            )
    for name in categorical_columns:
        if counts := Counter(non_null_values(train_rows, name)):
            encoders[name] = min(
                counts, key=lambda value: (-counts[value], value)
            ), sorted(counts)

    def transform(row):
        scaled = {
            name: (float(first_non_null(row[name], fill_value)) - mean) / std
            for name, (fill_value, mean, std) in scalers.items()
        }
        one_hot = [
            float(category == first_non_null(row[name], fill_value))
            for name, (fill_value, categories) in encoders.items()
            for category in categories
        ]
        return scaled, one_hot

    return transform


def psi(shares):
    """From (actual, expected) pairs."""
    return sum((a - e) * math.log((a + 1e-4) / (e + 1e-4)) for a, e in shares)


def ks_distance(first, second):
    first, second = sorted(first), sorted(second)
    diffs = (
        abs(bisect_right(first, x) * len(second) - bisect_right(second, x) * len(first))
        for x in first + second
    )
    return Fraction(max(diffs), len(first) * len(second))


def ks_two_sample_tail(distance, m, n):
    """Compute the exact two-sample KS p-value by counting lattice paths with integer arithmetic."""
    scaled_distance = int(distance * m * n)
    row = [1] + [0] * n
    for i in range(m + 1):
        for j in range(n + 1):
            row[j] = (
                row[j] + (row[j - 1] if j else 0)
                if abs(i * n - j * m) < scaled_distance
                else 0
            )
    return float(1 - Fraction(row[n], math.comb(m + n, m)))


def ks_tail(spark, distance, m, n):
    """Compute the KS p-value. Large batches use the one-sample distribution from Spark's bundled Commons Math."""
    if n <= 10_000:
        return ks_two_sample_tail(distance, m, n)
    ks_test = spark._jvm.org.apache.commons.math3.stat.inference.KolmogorovSmirnovTest()
    return 1 - ks_test.cdf(float(distance), round(Fraction(m * n, m + n)))


def chi_square_tail(spark, statistic, dof):
    """Compute the chi-square p-value using Spark's bundled Commons Math."""
    return spark._jvm.org.apache.commons.math3.special.Gamma.regularizedGammaQ(
        dof / 2, statistic / 2
    )


def bin_edges(baseline, values=()):
    """Return strictly increasing bin edges, or None if a bound is missing and there are no values to infer it from."""
    low = (
        min(values, default=None)
        if baseline["min_value"] is None
        else baseline["min_value"]
    )
    high = (
        max(values, default=None)
        if baseline["max_value"] is None
        else baseline["max_value"]
    )
    if not baseline["deciles"] and None in (low, high):
        return None
    edges = list(
        baseline["deciles"]
        or [low + i * ((high - low) / 10) for i in range(10)] + [high]
    )
    return list(
        accumulate(
            edges, lambda previous, edge: edge if edge > previous else previous + 1e-5
        )
    )


def quantile_sample(baseline):
    knots = [first_non_null(baseline["min_value"], 0)]
    for name in ("p25", "p50", "p75", "max_value"):
        knots.append(
            first_non_null(
                baseline[name], sum(knots) / 2 if name == "p50" else knots[-1]
            )
        )
    interpolated = np.interp(
        np.linspace(0, 1, 100), np.linspace(0, 1, 5), knots
    ).tolist()
    return sorted(
        first_non_null(baseline["quantiles_100"], baseline["deciles"], interpolated)
    )


def numeric_scores(spark, values, baseline):
    scores = {
        "psi": 0.0,
        "ks_stat": 0.0,
        "ks_p_value": 1.0,
        "chi2_stat": None,
        "chi2_p_value": None,
    }
    if not values:
        return scores
    edges = bin_edges(baseline, values)
    sample = quantile_sample(baseline)
    bin_counts = Counter(
        10 if x == edges[-1] else bisect_right(edges, x) for x in values
    )
    scores["psi"] = psi(
        (bin_counts[bin_index] / len(values), 0.1) for bin_index in range(1, 11)
    )
    if min(len(sample), len(values)) >= 2:
        distance = ks_distance(sample, values)
        scores |= {
            "ks_stat": float(distance),
            "ks_p_value": ks_tail(spark, distance, len(sample), len(values)),
        }
    return scores


def categorical_scores(spark, values, baseline):
    scores = {
        "psi": 0.0,
        "ks_stat": None,
        "ks_p_value": None,
        "chi2_stat": None,
        "chi2_p_value": None,
    }
    shares = {
        entry["category"]: entry["share"] for entry in baseline["frequencies"] or []
    }
    counts, n = Counter(values), len(values)
    if values:
        scores["psi"] = psi(
            (counts[category] / n, shares.get(category, 1e-4))
            for category in {*shares, *counts}
        )
    if n >= 5 and shares:
        observed = Counter(value if value in shares else None for value in values)
        weights = shares | ({None: 1e-4} if observed[None] else {})
        expected = {
            bucket: n * weight / sum(weights.values())
            for bucket, weight in weights.items()
        }
        scores["chi2_stat"] = sum(
            (observed[bucket] - e) ** 2 / e for bucket, e in expected.items()
        )
        if len(weights) > 1:
            scores["chi2_p_value"] = chi_square_tail(
                spark, scores["chi2_stat"], len(weights) - 1
            )
    return scores


def baseline_rows(content):
    """Parse a JSON baseline into one row per feature, or a single status row if it is invalid or empty."""
    try:
        document = json.loads(content)
    except (TypeError, ValueError):
        document = None
    if not isinstance(document, dict):
        return [{"feature_order": 0, "status": "invalid"}]
    features = [
        {
            "feature_order": order,
            "status": "ok",
            "feature": name,
            "feature_type": stats.get("type", "numerical"),
        }
        | {"num_samples": document.get("num_samples")}
        | {column: stats.get(key) for column, key in DOCUMENT_KEYS.items()}
        for order, (name, stats) in enumerate(document.get("features", {}).items(), 1)
    ]
    return features or [{"feature_order": 0, "status": "empty"}]
