import random

import pytest

from tests.support import assert_same_rows, collect_rows, sql_rows, read_table_rows
from tidegauge.operators.reshape import local_table
from tidegauge.plans.incremental import LabelStore, update_running_profile
from tidegauge.queries import loading_sql
from tidegauge.queries.catalog import SCHEMAS


def test_label_updates_are_idempotent_and_independent_of_batching(
    spark, odd_tables, tmp_path
):
    outcomes = read_table_rows(odd_tables, "loan_outcomes")
    random.Random(1).shuffle(outcomes)
    store = LabelStore(spark, tmp_path)
    for batch in (
        outcomes[:300],
        [],
        outcomes[200:500],
        outcomes[:300],
        outcomes[500:],
    ):
        store.apply(local_table(spark, batch, SCHEMAS["loan_outcomes"]))
    expected = sql_rows(odd_tables, loading_sql.CURRENT_LABELS)
    assert_same_rows(store.current().select(*expected[0]), expected)
    store.compact()
    assert_same_rows(
        LabelStore(spark, tmp_path).current().select(*expected[0]), expected
    )


def test_running_profile_from_out_of_order_loads_matches_full_load(spark, tmp_path):
    values_by_month = {
        1: [None],
        2: [1e9 + 1],
        3: [1e9 + 2, float("nan"), 1e9 + 6],
        4: [None],
    }
    df = spark.createDataFrame(
        [(month, x) for month, values in values_by_month.items() for x in values],
        "month int, x double",
    )
    for month in (3, 1, 2, 3, 4):
        incremental_df = update_running_profile(
            df.filter(f"month = {month}"), ["x"], "month", tmp_path / "stepwise"
        )
    assert_same_rows(
        incremental_df,
        collect_rows(update_running_profile(df, ["x"], "month", tmp_path / "at_once")),
    )
    assert [tuple(row)[2:6] for row in sorted(incremental_df.collect())] == [
        (0, 1, None, None),
        (1, 1, 1e9 + 1, 0),
        (3, 2, 1e9 + 3, pytest.approx(7**0.5)),
        (3, 3, 1e9 + 3, pytest.approx(7**0.5)),
    ]
