import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import collect_by_key, is_close
from tidegauge.operators import percentiles
from tidegauge.operators.ordering import (
    SLICE_COLUMN,
    consecutive_runs,
    assign_range_slices,
    with_group_position,
    running_totals,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_totals_across_range_slices(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + [None, None, f"k{i % 40}"]), i, rng.randrange(5))
        for i in range(2000)
    ]
    df = spark.createDataFrame(
        rows, "key string, place int, weight bigint"
    ).repartition(5)
    result = collect_by_key(running_totals(df, ["key"], ["place"], ["weight"]), "place")
    for group in brute_force.group_rows(rows, 0).values():
        prefix_sums = list(accumulate((weight for _, _, weight in group), initial=0))
        assert [
            result[position]["weight_before"] for _, position, _ in group
        ] == prefix_sums[:-1]
        assert {result[position]["weight_total"] for _, position, _ in group} == {
            prefix_sums[-1]
        }


def test_single_group_is_distributed_across_all_range_slices(spark):
    slice_sizes = (
        assign_range_slices(
            spark.range(8000).withColumn("key", F.lit(1)), ["key"], ["id"]
        )
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    )
    assert len(slice_sizes) == 8
    assert max(size for _, size in slice_sizes) < 1600


def test_group_position_handles_no_keys_and_empty_input(spark):
    positions = with_group_position(spark.range(500), [], [F.desc("id")]).collect()
    assert {(row.id + row.position, row.group_size) for row in positions} == {
        (499, 500)
    }
    assert with_group_position(spark.range(0), [], ["id"]).count() == 0


@pytest.mark.parametrize("block", [1, 3, 16, 1000])
def test_consecutive_runs_are_independent_of_block_size(spark, block):
    rng = random.Random(2)
    positions = [
        position
        for position in range(-60, 200)
        if rng.random() < 0.8 or 40 < position < 100
    ]
    expected = []
    for _, run in groupby(enumerate(positions), lambda pair: pair[1] - pair[0]):
        run_positions = [position for _, position in run]
        expected.append(("k", run_positions[0], len(run_positions), run_positions[-1]))
    df = spark.createDataFrame(
        [("k", position, position) for position in positions],
        "key string, at int, last int",
    )
    assert (
        sorted(
            map(
                tuple,
                consecutive_runs(df, ["key"], "at", {"last": F.max}, block).collect(),
            )
        )
        == expected
    )


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(5)
    return {
        None: rng.lognormal(3, 2, 3000).tolist() + [None, float("nan")],
        "narrow": (1e8 + rng.normal(0, 0.01, 1001)).tolist(),
        "tied": rng.choice([0.0, 0.0, 0.0, 1.0, 7.5], 700).tolist(),
        "constant": [0.1] * 300,
        "missing": [None] * 200,
        **{
            f"size {size}": rng.normal(size=size).tolist()
            for size in (1, 2, 3, 10, 99, 100, 101, 102, 201)
        },
    }


@pytest.mark.parametrize("interpolate", [True, False])
@pytest.mark.parametrize(
    ("max_values", "max_listed"),
    [(10**6, 100), (100, 100), (0, 100), (100, 1)],
    ids=["sorted", "mixed", "ranked", "unlisted"],
)
def test_summaries_match_numpy_for_every_ranking_strategy(
    spark, samples, monkeypatch, max_values, max_listed, interpolate
):
    monkeypatch.setattr(percentiles, "MAX_GROUP_VALUES", max_values)
    monkeypatch.setattr(percentiles, "MAX_LISTED_GROUPS", max_listed)
    df = spark.createDataFrame(
        [(key, x) for key, values in samples.items() for x in values],
        "key string, x double",
    )
    result = collect_by_key(
        percentiles.summarize(df, ["x"], range(101), ["key"], interpolate), "key"
    )
    assert result.keys() == samples.keys()
    for key, all_values in samples.items():
        values, row = (
            sorted(x for x in all_values if x is not None and x == x),
            result[key],
        )
        assert (row["n"], row["missing_count"]) == (
            len(values),
            len(all_values) - len(values),
        )
        if not values:
            assert {
                row[name]
                for name in (
                    "total",
                    "mean_value",
                    "std_value",
                    "min_value",
                    "percentiles",
                )
            } == {None}
            continue
        nearest_rank = [
            values[max(-(-p * len(values) // 100) - 1, 0)] for p in range(101)
        ]
        assert is_close(
            row["percentiles"],
            np.percentile(values, range(101)).tolist() if interpolate else nearest_rank,
        )
        assert row["percentiles"] == sorted(row["percentiles"])
        assert (row["min_value"], row["max_value"]) == (values[0], values[-1])
        assert row["mean_value"] == pytest.approx(np.mean(values), rel=1e-12)
        expected_std = np.std(values, ddof=1) if values[0] < values[-1] else 0
        assert row["std_value"] == pytest.approx(expected_std, rel=1e-6, abs=0)


def test_global_percentiles_above_max_table_values(spark, monkeypatch):
    monkeypatch.setattr(percentiles, "MAX_TABLE_VALUES", 10)
    summary = percentiles.summarize(spark.range(1001), ["id"], [0, 25, 100]).first()
    assert summary.percentiles == [0, 250, 1000]
