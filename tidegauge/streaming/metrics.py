"""Live confusion matrices from two streams: predictions, and decisions that may arrive late or be corrected."""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from tidegauge.operators.evaluation import confusion_matrix, metrics, with_decisions
from tidegauge.operators.outcomes import as_decisions
from tidegauge.operators.reshape import union_by_name
from tidegauge.sources.load_table import merge_by_sum
from tidegauge.streaming.job import StreamJob

KEYS = ["model_id", "scored_day"]
PREDICTION_COLUMNS = ["prediction_id", "loan_id", *KEYS, "predicted"]
ARROW_BATCHES_PER_CHUNK = 32
# Decision events have an empty `cell`. The last three columns are the sort key for finding a loan's latest decision.
_COMBINED_EVENT_SCHEMA = "entry string, loan_id string, cell string, n long, recorded long, outcome_id long, label int"
# Pack each event into one JSON column: Spark converts every column to pandas per group, which costs more than parsing.
_EVENT_JSON_EXPR = """
    IF(cell = '', to_json(struct(loan_id, array(recorded, outcome_id, label) AS decision)),
       to_json(struct(loan_id, cell, n))) AS event"""
_CHANGE_COLUMNS = pd.Index(["cell", "label", "change"])

# Pickle this module's functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def prediction_events(
    predictions: DataFrame, outcomes: DataFrame, registry: DataFrame
) -> DataFrame:
    """Union predictions and outcomes into one input stream for ``LiveMetrics``, so a single checkpoint covers both."""
    classified_df = with_decisions(predictions, registry).where("predicted IS NOT NULL")
    dated_df = classified_df.withColumn("scored_day", F.to_date("scored_at"))
    return union_by_name([dated_df.select(*PREDICTION_COLUMNS), as_decisions(outcomes)])


class LiveMetrics(StreamJob):
    """Maintains a confusion matrix per model and scoring day.

    A stream-stream join cannot retract counts when a decision is corrected. Instead, the state store holds each loan's
    latest decision and its prediction counts per cell (model, day and class), and each micro-batch emits deltas.
    Work scales with the micro-batch size, and a loan's state does not grow with its number of predictions. Predictions
    are partitioned by their own IDs, while decisions stay in their input partitions. Both are pre-aggregated within
    those partitions, so even a heavily skewed loan shuffles only a few rows to the task that holds its state.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.matrices = self.table("matrices", merge_by_sum(KEYS))

    def prepare(self, stream: DataFrame) -> DataFrame:
        cell_struct = F.struct(*KEYS, "predicted")
        events_df = _deduplicate_predictions(stream).select(
            # Loan IDs that differ only in their last two characters share a state key to amortize per-call overhead.
            F.expr("left(loan_id, length(loan_id) - 2) AS entry"),
            F.col("loan_id").cast("string"),
            F.when(F.col("prediction_id").isNotNull(), F.to_json(cell_struct))
            .otherwise("")
            .alias("cell"),
            F.expr(
                "zeroifnull(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', recorded_at)) AS recorded"
            ),
            F.expr("bigint(zeroifnull(outcome_id)) AS outcome_id"),
            F.expr("int(coalesce(label, -1)) AS label"),
        )
        grouped_events = (
            events_df.mapInArrow(_combine_events, _COMBINED_EVENT_SCHEMA)
            .selectExpr("entry", _EVENT_JSON_EXPR)
            .groupBy("entry")
        )
        deltas_df = grouped_events.applyInPandasWithState(
            _update_state_and_emit_deltas,
            "cell string, label int, change long",
            "loans string",
            "update",
            "NoTimeout",
        )
        cell_type = stream.select(cell_struct).schema[0].dataType
        return deltas_df.withColumn("cell", F.from_json("cell", cell_type)).select(
            "cell.*", "label", "change"
        )

    def store(self, rows: DataFrame, load: int) -> None:
        self.matrices.put(load, confusion_matrix(rows, KEYS, weight="change"))

    def result(self) -> DataFrame:
        return (
            self.matrices.read()
            .where("tn + fp + fn + tp > 0")
            .select("*", *metrics("accuracy"))
        )


def _deduplicate_predictions(events_df: DataFrame) -> DataFrame:
    """Drop redelivered predictions. Applying a decision is idempotent, so decisions need no deduplication state."""
    # The coalesce stops either source's filter from being constant-folded, which would disable file skipping on a stream.
    is_decision = F.expr(
        "prediction_id IS NULL AND coalesce(prediction_id, outcome_id) IS NOT NULL"
    )
    return (
        events_df.where(~is_decision)
        .dropDuplicates(["prediction_id", "outcome_id"])
        .union(events_df.where(is_decision))
    )


def _combine_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each chunk of events into per-loan prediction counts by cell and each loan's latest decision."""
    group_keys = ["entry", "loan_id", "cell"]
    decision_columns = ["recorded", "outcome_id", "label"]
    while chunk := list(islice(batches, ARROW_BATCHES_PER_CHUNK)):
        events = pa.Table.from_batches(chunk).sort_by(
            [(name, "ascending") for name in decision_columns]
        )
        grouped_events = events.group_by(group_keys, use_threads=False)
        aggregated = grouped_events.aggregate(
            [([], "count_all"), *((name, "last") for name in decision_columns)]
        )
        yield from aggregated.rename_columns(
            [*group_keys, "n", *decision_columns]
        ).to_batches()


def _update_state_and_emit_deltas(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply events to a group's loan state and yield the deltas in prediction-decision pairs per cell and label."""
    loan_states = json.loads(state.get[0]) if state.exists else {}
    deltas = defaultdict(int)
    for batch in batches:
        for event in json.loads(f"[{','.join(batch['event'].tolist())}]"):
            loan_state = loan_states.setdefault(
                event.get("loan_id"), {"decision": [], "cells": {}}
            )
            stored_decision = loan_state["decision"]
            cell_counts = loan_state["cells"]
            if cell := event.get("cell"):
                cell_counts[cell] = cell_counts.get(cell, 0) + event["n"]
                if stored_decision:
                    deltas[cell, stored_decision[-1]] += event["n"]
            elif (incoming_decision := event["decision"]) > stored_decision:
                loan_state["decision"] = incoming_decision
                for cell, count in cell_counts.items():
                    deltas[cell, incoming_decision[-1]] += count
                    if stored_decision:
                        deltas[cell, stored_decision[-1]] -= count
    state.update((json.dumps(loan_states),))
    if rows := [(*key, delta) for key, delta in deltas.items() if delta]:
        yield pd.DataFrame(rows, columns=_CHANGE_COLUMNS, dtype=object)
