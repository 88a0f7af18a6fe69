"""Check that streaming jobs produce the same tables whether input arrives at once or in chunks with failures."""

import random
import re
from datetime import datetime
from functools import partial

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import write_part
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    sql_rows,
    read_table_rows,
)
from tidegauge.operators.baseline import Baseline
from tidegauge.operators.classifier import ModelBundle
from tidegauge.operators.detection import DriftDetector
from tidegauge.operators.reshape import local_table
from tidegauge.queries import catalog, drift, loading, streams, streams_sql
from tidegauge.queries.catalog import LOAN_FEATURES, MODEL_KEYS, SCHEMAS
from tidegauge.settings import ModelSettings
from tidegauge.sources.artifacts import save_bundle
from tidegauge.sources.files import read_stream
from tidegauge.sources.load_table import LoadTable
from tidegauge.streaming.alerts import IncidentAlerts
from tidegauge.streaming.arrivals import ArrivalAudit, DailyCategoryCounts
from tidegauge.streaming.drift import DriftMonitor, SlidingWindowDriftMonitor
from tidegauge.streaming.ingest import UploadIngest
from tidegauge.streaming.metrics import LiveMetrics, _combine_events, prediction_events
from tidegauge.streaming.scoring import RequestScorer

NUM_CHUNKS = 3


@pytest.fixture
def run_in_pieces(spark, odd_tables, tmp_path):
    """Stream shuffled tables to a job in chunks. The last chunk fails once, after writing output but before commit."""

    def run(job, *table_names, combine=lambda stream: stream):
        for table in vars(job).values():
            if isinstance(table, LoadTable):
                table.compact_every = 2
        rows_by_table = {
            name: read_table_rows(odd_tables, name) for name in table_names
        }
        for rows in rows_by_table.values():
            random.Random(4).shuffle(rows)

        def catch_up():
            return job.catch_up(
                combine(
                    *(
                        read_stream(spark, tmp_path / name, SCHEMAS[name])
                        for name in table_names
                    )
                )
            )

        for chunk in range(NUM_CHUNKS):
            for name, rows in rows_by_table.items():
                write_part(
                    tmp_path / name,
                    f"piece-{chunk}",
                    rows[chunk::NUM_CHUNKS],
                    SCHEMAS[name],
                )
            if chunk == NUM_CHUNKS - 1:
                original_store = job.store
                job.store = lambda *args: original_store(*args) or 1 / 0
                with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
                    catch_up()
                job.store = original_store
            result_df = catch_up()
        return result_df

    return run


def test_upload_ingest(spark, odd_tables, tmp_path, run_in_pieces):
    job = UploadIngest(spark, tmp_path / "out", catalog.APPLICATION_UPLOAD_LAYOUT)
    assert_same_rows(
        run_in_pieces(job, "landing_files"),
        collect_rows(streams.ingest_files(spark, odd_tables)),
    )
    typed_df = loading.typed_rows(spark, odd_tables)
    assert_same_rows(
        job.applications.rows().select(typed_df.columns), collect_rows(typed_df)
    )
    for file in collect_by_key(job.applications.files(), "file_id").values():
        assert (file["status"] == "ok") == (not file["reason"])


def test_drift_monitor(spark, odd_tables, tmp_path, run_in_pieces):
    detector = drift.build_batch_detector(spark, odd_tables)
    streamed_df = run_in_pieces(
        DriftMonitor(spark, tmp_path / "out", detector), "inference_requests"
    )
    batch_df = detector.incidents(catalog.requests(spark, odd_tables))
    assert_same_rows(
        streamed_df.drop("raised_at"), collect_rows(batch_df.drop("raised_at"))
    )


def test_daily_counts(spark, odd_tables, tmp_path, run_in_pieces):
    job = DailyCategoryCounts(
        spark, tmp_path / "out", LOAN_FEATURES.categorical, MODEL_KEYS
    )
    assert_same_rows(
        run_in_pieces(job, "inference_requests"),
        sql_rows(odd_tables, streams_sql.WINDOW_COUNTS),
    )


def test_sliding_window_psi(spark, odd_tables, tmp_path, run_in_pieces):
    baseline = catalog.load_model_distributions(spark, odd_tables)
    detector = DriftDetector(
        baseline, LOAN_FEATURES.numeric, keys=[*MODEL_KEYS, "window_start"], tests=False
    )
    job = SlidingWindowDriftMonitor(spark, tmp_path / "out", detector)
    assert_same_rows(
        run_in_pieces(job, "inference_requests"),
        sql_rows(odd_tables, streams_sql.SLIDING_PSI),
    )


def test_arrival_audit(spark, odd_tables, tmp_path, run_in_pieces):
    job = ArrivalAudit(spark, tmp_path / "out")
    expected = sql_rows(odd_tables, streams_sql.LATE_ROWS)
    assert_same_rows(run_in_pieces(job, "inference_requests"), expected)
    assert (
        len(collect_by_key(job.late_requests.read(), "request_id"))
        == sum(day["late"] for day in expected)
        > 0
    )


def test_live_metrics(spark, odd_tables, tmp_path, run_in_pieces):
    registry = catalog.table(spark, odd_tables, "model_registry")
    job = LiveMetrics(spark, tmp_path / "out")
    combine = partial(prediction_events, registry=registry)
    result_df = run_in_pieces(job, "prediction_log", "loan_outcomes", combine=combine)
    assert_same_rows(result_df, sql_rows(odd_tables, streams_sql.LIVE_METRICS))


def test_incident_alerts(spark, odd_tables, tmp_path, run_in_pieces):
    job = IncidentAlerts(
        spark, tmp_path / "out", catalog.table(spark, odd_tables, "model_registry")
    )
    alerts_df = run_in_pieces(job, "incident_log").drop("raised_at")
    assert_same_rows(alerts_df, sql_rows(odd_tables, streams_sql.INCIDENT_ALERTS))


def test_request_scorer(spark, odd_tables, tmp_path, run_in_pieces):
    with pytest.raises(FileNotFoundError):
        RequestScorer(spark, tmp_path / "out", tmp_path / "model")
    loans_df = catalog.table(spark, odd_tables, "loan_applications")
    bundle = ModelBundle.fit(
        loans_df, LOAN_FEATURES, ModelSettings(n_estimators=2, max_depth=3)
    )
    save_bundle(spark, bundle, tmp_path / "model")
    streamed_df = run_in_pieces(
        RequestScorer(spark, tmp_path / "out", tmp_path / "model"), "inference_requests"
    )
    batch_df = bundle.score(
        catalog.requests(spark, odd_tables), ["request_id", "submitted_at"]
    ).distinct()
    assert_same_rows(streamed_df, collect_rows(batch_df))


def test_incident_alerts_accept_arbitrarily_late_rows(spark, tmp_path):
    job = IncidentAlerts(spark, tmp_path / "out", registry=None)
    for chunk, years in enumerate([(2001, 2025), (2001, 2002)]):
        rows = [
            {
                "incident_id": str(y),
                "raised_at": datetime(y, 1, 1),
                "drifted_features": ["x"],
            }
            for y in years
        ]
        write_part(tmp_path / "in", f"piece-{chunk}", rows, SCHEMAS["incident_log"])
        alerts_df = job.catch_up(
            read_stream(spark, tmp_path / "in", SCHEMAS["incident_log"])
        )
    assert sorted(row.incident_id for row in alerts_df.collect()) == [
        "2001",
        "2002",
        "2025",
    ]


def test_late_request_payload_is_saved_but_excluded_from_state_store(spark, tmp_path):
    late_row = {
        "request_id": 1,
        "submitted_at": datetime(2025, 1, 1),
        "received_at": datetime(2025, 2, 1),
    }
    write_part(
        tmp_path / "in",
        "piece",
        [late_row | {"remarks": "a long story"}] * 2,
        SCHEMAS["inference_requests"],
    )
    job = ArrivalAudit(spark, tmp_path)
    job.catch_up(read_stream(spark, tmp_path / "in", SCHEMAS["inference_requests"]))
    assert [row.remarks for row in job.late_requests.read().collect()] == [
        "a long story"
    ]
    (state_row,) = (
        spark.read.format("statestore").load(str(tmp_path / "checkpoint")).collect()
    )
    assert "story" not in repr(state_row)


def test_live_metrics_state_holds_counts_not_individual_predictions(spark, tmp_path):
    schema = """prediction_id long, loan_id string, model_id long, scored_day date, predicted int,
                recorded_at timestamp_ntz, outcome_id long, label int"""
    job = LiveMetrics(spark, tmp_path)
    loan = {"loan_id": "L1", "model_id": 1, "predicted": 1}
    chunks = [[{"prediction_id": i} for i in range(5000)]]
    chunks += [[{"outcome_id": 1, "label": 1}], [{"outcome_id": 2, "label": 0}]]
    for chunk, (rows, expected) in enumerate(
        zip(chunks, [[], [(0, 5000)], [(5000, 0)]])
    ):
        write_part(
            tmp_path / "in", f"piece-{chunk}", [loan | row for row in rows], schema
        )
        assert (
            job.catch_up(read_stream(spark, tmp_path / "in", schema))
            .select("fp", "tp")
            .collect()
            == expected
        )
    (state_row,) = (
        spark.read.format("statestore").load(str(tmp_path / "checkpoint")).collect()
    )
    assert len(repr(state_row)) < 500


@pytest.fixture
def deliver_events(spark, tmp_path):
    """Append a chunk to the prediction and outcome sources and return their combined event stream."""
    registry = local_table(spark, [], SCHEMAS["model_registry"])

    def append_chunk(chunk, predictions=(), outcomes=()):
        defaults = {
            "model_id": 1,
            "scored_at": datetime(2025, 1, 1),
            "probability": 0.9,
        }
        outcome_columns = ("outcome_id", "loan_id", "recorded_at", "loan_status")
        sources = {
            "prediction_log": [
                defaults | {"prediction_id": pred_id, "loan_id": loan}
                for pred_id, loan in predictions
            ],
            "loan_outcomes": [dict(zip(outcome_columns, row)) for row in outcomes],
        }
        for name, rows in sources.items():
            write_part(tmp_path / name, f"piece-{chunk}", rows, SCHEMAS[name])
        return prediction_events(
            *(read_stream(spark, tmp_path / name, SCHEMAS[name]) for name in sources),
            registry,
        )

    return append_chunk


def test_stateful_udf_receives_key_and_single_event_column(
    spark, tmp_path, deliver_events
):
    plan = (
        LiveMetrics(spark, tmp_path / "out")
        .prepare(deliver_events(0))
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    (udf_args,) = re.findall(r"_differences\((.*?)\)", plan)
    assert re.findall(r"(\w+)#", udf_args) == ["entry", "event"]


def test_live_metrics_handle_duplicates_and_corrections_for_edge_case_loan_ids(
    spark, tmp_path, deliver_events
):
    # Synthetic loan IDs, including some that require JSON escaping.
    loan_ids = [None, "", "x", 'a"},{"b', "back\\slash\n", "\u00e9\U0001f600 1"]
    job = LiveMetrics(spark, tmp_path / "out")
    day = datetime(2025, 1, 2)
    large_id = 2**62
    predictions = list(enumerate(loan_ids))
    approvals = [
        (large_id + 2 * pred_id, loan, day, "Y") for pred_id, loan in predictions
    ]
    corrections = [
        (1, "", datetime(2025, 1, 3), None),
        (2, "x", None, "N"),
        (large_id + 7, loan_ids[3], day, " N "),
        (3, loan_ids[4], day, "N"),
    ]
    chunks = [
        (predictions * 2, approvals * 2),
        ([], []),
        (predictions, corrections),
        ([(9, loan_ids[3])], approvals),
    ]
    for chunk, (inputs, expected) in enumerate(
        zip(chunks, [(0, 6), (0, 6), (1, 4), (2, 4)])
    ):
        assert job.catch_up(deliver_events(chunk, *inputs)).select(
            "fp", "tp"
        ).collect() == [expected]


def test_live_metrics_exclude_outcome_ids_from_dedup_state_and_read_sources_once(
    spark, tmp_path, deliver_events
):
    job = LiveMetrics(spark, tmp_path / "out")
    day = datetime(2025, 1, 2)
    predictions = [(1, "L1"), (2, "L2")] * 2
    outcomes = [(7, "L1", day, "N"), (8, "L1", day, "Y")] * 2
    query = job.start(deliver_events(0, predictions, outcomes))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        predictions + outcomes
    )
    dedup_state_df = (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(str(tmp_path / "out" / "checkpoint"))
    )
    assert set(dedup_state_df.select("key.*").collect()) == {(1, None), (2, None)}


def test_live_metrics_keep_only_first_event_with_null_id(
    spark, tmp_path, deliver_events
):
    job = LiveMetrics(spark, tmp_path / "out")
    job.catch_up(
        deliver_events(0, [(1, "L1")], [(None, "L1", datetime(2025, 1, 2), "Y")])
    )
    result_df = job.catch_up(
        deliver_events(1, [(None, "L1")], [(None, "L1", datetime(2025, 1, 3), "N")])
    )
    assert result_df.select("fp", "tp").collect() == [(0, 1)]


def test_hot_key_is_preaggregated_to_one_row_per_cell_plus_latest_outcome():
    loan = {"entry": "", "loan_id": "L1"}
    events = [
        loan | {"cell": "ab"[i % 2], "recorded": 0, "outcome_id": 0, "label": -1}
        for i in range(9000)
    ]
    events += [
        loan | {"cell": "", "recorded": i % 7, "outcome_id": i, "label": i % 2}
        for i in range(1000)
    ]
    random.Random(1).shuffle(events)
    combined = pa.Table.from_batches(
        _combine_events(iter(pa.Table.from_pylist(events).to_batches(1000)))
    )
    rows = sorted(tuple(row.values())[2:] for row in combined.to_pylist())
    assert rows == [("", 1000, 6, 993, 1), ("a", 4500, 0, 0, -1), ("b", 4500, 0, 0, -1)]


def test_open_range_values_are_reread_only_when_bounds_change(spark, tmp_path):
    baseline = Baseline.by_type(
        local_table(spark, [{"feature": "x"}], SCHEMAS["baseline_features"])
    )
    detector = DriftDetector(baseline, ["x"], keys=["batch"])
    schema = "batch int, x double"
    job = DriftMonitor(spark, tmp_path, detector)
    reread_key_counts = []
    original_history = job.tallies.history

    def spy_history(keys, *args, **kwargs):
        reread_key_counts.extend([keys.count()] if "feature" in keys.columns else [])
        return original_history(keys, *args, **kwargs)

    job.tallies.history = spy_history
    for chunk, values in enumerate([[0, 100, None], range(1, 60), [500]]):
        write_part(
            tmp_path / "in",
            f"piece-{chunk}",
            [{"batch": 1, "x": value} for value in values],
            schema,
        )
        streamed_df = job.catch_up(read_stream(spark, tmp_path / "in", schema))
        batch_df = detector.incidents(spark.read.parquet(str(tmp_path / "in")))
        assert_same_rows(
            streamed_df.drop("raised_at"), collect_rows(batch_df.drop("raised_at"))
        )
    assert reread_key_counts == [0, 0, 1]


def test_drift_monitor_avoids_redundant_scans_of_input_and_counts(
    spark, odd_tables, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    job = DriftMonitor(spark, tmp_path, drift.build_batch_detector(spark, odd_tables))
    plans = []
    is_cached = []
    assert job.detector.numeric.open_features

    def get_fully_cached_rdd_ids():
        rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {
            info.id()
            for info in rdd_infos
            if info.numCachedPartitions() == info.numPartitions()
        }

    def spy_put_tallies(load, rows, original_put=job.tallies.put):
        is_cached.append(bool(get_fully_cached_rdd_ids() - existing_rdd_ids))
        return original_put(load, rows)

    def spy_put_incidents(load, rows, original_put=job.incidents.put):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return original_put(load, rows)

    existing_rdd_ids = get_fully_cached_rdd_ids()
    job.tallies.put, job.incidents.put = spy_put_tallies, spy_put_incidents
    job.catch_up(catalog.read_table_stream(spark, odd_tables, "inference_requests"))
    assert is_cached == [True]
    (plan,) = plans
    scanned_tables = re.findall(r"FileScan.*/(\w+)/load=0", plan)
    assert sorted(scanned_tables) == ["open_bins", "tallies", "tallies", "tallies"]
    assert not re.search(r"Exchange hashpartitioning\(.*up_to", plan)


def test_drift_monitor_matches_batch_for_null_keys_duplicates_and_empty_chunks(
    spark, tmp_path
):
    profile = [
        {"feature": "x", "feature_order": 0, "deciles": list(range(11))},
        {"feature": "y", "feature_order": 1},
        {
            "feature": "c",
            "feature_type": "categorical",
            "frequencies": [{"category": "a", "share": 1.0}],
        },
    ]
    baseline = Baseline.by_type(
        local_table(spark, profile, SCHEMAS["baseline_features"])
    )
    detector = DriftDetector(baseline, ["x", "y"], ["c"], keys=["batch"])
    job = DriftMonitor(spark, tmp_path, detector)
    schema = "batch int, x double, y double, c string"
    values = [
        (1, "a"),
        (1, "a"),
        (4.5, ""),
        (99, "b"),
        (float("nan"), None),
        (None, None),
    ]
    rows = [
        {"batch": batch, "x": x, "y": x, "c": c}
        for batch in (None, 1)
        for x, c in values
    ] + [{"batch": 2}]
    for chunk, chunk_rows in enumerate([rows, [], [*rows, {"y": -3}]]):
        write_part(tmp_path / "in", f"piece-{chunk}", chunk_rows, schema)
        streamed_df = job.catch_up(read_stream(spark, tmp_path / "in", schema))
    batch_df = detector.incidents(spark.read.parquet(str(tmp_path / "in")))
    assert_same_rows(
        streamed_df.drop("raised_at"), collect_rows(batch_df.drop("raised_at"))
    )
    assert dict(streamed_df.select("batch", "batch_sample_size").collect()) == {
        None: 13,
        1: 12,
        2: 2,
    }
