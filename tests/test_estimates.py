"""Test that sketch-based estimates stay within their error bounds, including on edge-case distributions."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tests import brute_force
from tests.support import collect_by_key, read_table_rows
from tidegauge.operators.evaluation import (
    approximate_roc_auc,
    evaluate,
    quality_by_category,
    roc_auc,
)
from tidegauge.operators.profiling import approximate_profile
from tidegauge.operators.reshape import local_table
from tidegauge.queries import profiles

# SQL expressions that map a noisy score `s` between 0 and 1.5 to a probability.
DISTRIBUTIONS = {
    "even": "s / 1.5",
    "squeezed": "0.5 + s * 1e-9",
    "two values": "double(s > 0.7)",
    "mostly tied": "IF(s < 1.2, 0.3D, s / 1.5)",
    "constant": "0.5D",
}


def assert_within_bounds(row, values):
    n, quantiles = len(values), row["quantiles_100"]
    assert (row["n"], row["mean_value"]) == (n, pytest.approx(np.mean(values)))
    assert (len(quantiles), quantiles[0], quantiles[-1]) == (101, values[0], values[-1])
    assert quantiles == sorted(quantiles)
    for percent, quantile in enumerate(quantiles):
        assert bisect_left(values, quantile) <= n * (percent / 100 + 0.001) + 1
        assert bisect_right(values, quantile) >= n * (percent / 100 - 0.001) - 1
    assert row["distinct_estimate"] == pytest.approx(len(set(values)), rel=0.05, abs=1)


def test_approximate_profile_of_inference_requests(spark, tables):
    requests = read_table_rows(tables, "inference_requests")
    profile = collect_by_key(
        profiles.compute_approximate_profile(spark, tables), "feature"
    )
    assert len(profile) == 5
    for feature, row in profile.items():
        assert_within_bounds(
            row, sorted(brute_force.non_null_values(requests, feature))
        )


def test_approximate_profile_of_sorted_data_in_many_partitions(spark):
    row = approximate_profile(
        spark.range(300_000, numPartitions=150).selectExpr("id * id AS x"), ["x"]
    ).first()
    assert_within_bounds(row.asDict(), [float(i * i) for i in range(300_000)])


@pytest.mark.usefixtures("many_partitions")
def test_exact_and_approximate_roc_auc_across_score_distributions(spark):
    scored_df = spark.range(60_000, numPartitions=16).selectExpr(
        "int(id % 9 = 0) AS label", "rand(1) + label / 2 AS s"
    )
    stack_expr = "stack({}, {})".format(
        len(DISTRIBUTIONS),
        ", ".join(f"'{name}', {expr}" for name, expr in DISTRIBUTIONS.items()),
    )
    predictions_df = scored_df.selectExpr(
        "label", f"{stack_expr} AS (spread, probability)"
    )
    exact, estimated = (
        collect_by_key(auc_fn(predictions_df, ["spread"]), "spread")
        for auc_fn in (roc_auc, approximate_roc_auc)
    )
    for name, group_pdf in predictions_df.toPandas().groupby("spread"):
        expected_auc = brute_force.roc_auc(
            list(zip(group_pdf.label, group_pdf.probability))
        )
        assert exact[name]["roc_auc"] == pytest.approx(expected_auc, abs=1e-12)
        assert estimated[name]["auc_estimate"] == pytest.approx(expected_auc, abs=0.002)


def test_metrics_for_empty_input_and_perfect_predictions(spark):
    perfect_df = spark.range(10).selectExpr(
        "int(id % 2) AS label", "label * 0.8D AS probability", "label AS predicted"
    )
    assert tuple(evaluate(perfect_df).first()) == (10, 5, 0, 0, 5, 1, 1, 1, 1, 1)
    assert tuple(evaluate(perfect_df.where("label > 1")).first()) == (
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        None,
    )


@pytest.mark.parametrize("keys", [[], ["model"]])
def test_quality_by_category_is_exact_with_ties_duplicates_and_nulls(
    spark, many_partitions, keys
):
    random_choice = random.Random(3).choice
    features = ["home.area", "approved", "model"]
    choices = {
        "model": [1, 2, None],
        "home.area": ["a", "A", "a ", "", None],
        "approved": [0, 1, None],
        "probability": [-0.0, *[0.5] * 10, *(step / 20 for step in range(21))],
        "label": [0, 1],
        "predicted": [0, 1],
    }
    rows = [
        {name: random_choice(values) for name, values in choices.items()}
        for _ in range(500)
    ]
    rows += [*rows[:50], rows[0] | {"home.area": "alone"}]
    segments = defaultdict(list)
    for row, name in product(rows, features):
        if row[name] is not None:
            segments[*(row[key] for key in keys), name, str(row[name])].append(row)

    schema = "model int, `home.area` string, approved int, probability double, label int, predicted int"
    scored_df = local_table(spark, rows, schema)
    actual = {
        row[:-5]: row
        for row in quality_by_category(scored_df, features, keys).collect()
    }
    assert actual.keys() == segments.keys()
    for segment, segment_rows in segments.items():
        indicators = [
            (row["label"], row["predicted"], row["label"] == row["predicted"])
            for row in segment_rows
        ]
        expected_auc = brute_force.roc_auc(
            [(row["label"], row["probability"]) for row in segment_rows]
        )
        assert actual[segment][-5:] == (
            len(segment_rows),
            *(sum(column) / len(segment_rows) for column in zip(*indicators)),
            expected_auc,
        )
    assert quality_by_category(scored_df.limit(0), features, keys).isEmpty()
    assert quality_by_category(scored_df, [], keys).isEmpty()
