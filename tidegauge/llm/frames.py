"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.columns import named, text
from tidegauge.operators.joins import broadcast_if_small
from tidegauge.workspace import materialize

# Estimated size of a row with one or two numeric columns in a broadcast hash table.
KEY_BYTES = 48


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other input columns cannot collide with an operator's own columns."""
    return docs.select(
        named(id_column).cast("long").alias("doc_id"), text(text_column).alias("text")
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame, rebalancing it into evenly sized files regardless of its partition count."""
    return materialize(df.hint("rebalance"))


def join_side(df: DataFrame, row_bytes: int = KEY_BYTES) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of fixed-width rows if its row count is small enough."""
    return broadcast_if_small(df, df.count() * row_bytes)


def exclude_ids(docs: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Anti-join ``docs`` against ``ids.doc_id``. Text is shuffled only if ``ids`` is too large to broadcast."""
    excluded_ids = join_side(materialize(ids.select(F.col("doc_id").alias("gone"))))
    return docs.join(
        excluded_ids, named(id_column).eqNullSafe(excluded_ids["gone"]), "left_anti"
    )


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size together with its class definitions."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles as the wrapped value. Broadcasts use plain pickle, which would serialize its class by reference."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
