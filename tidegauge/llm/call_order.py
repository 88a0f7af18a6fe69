"""Topological sort of tool calls that preserves the log order as far as possible.

A call logged before one of its direct or transitive dependencies is displaced: it moves to just after its latest
dependency, called its anchor. Only displaced calls are iterated over, so an already ordered chain of any length needs
no iterations, a reversed chain needs O(log n), and no conversation is ever collected into a single task. Other graphs
may need one iteration per call on their longest displaced path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.frames import KEY_BYTES, join_side, stored
from tidegauge.workspace import materialize

_ROW_BYTES = 4 * KEY_BYTES


def displaced_calls(edges: DataFrame) -> DataFrame:
    """Return one row per displaced call: ``event``, ``anchor``, ``step`` (offset from the anchor) and ``is_cyclic``.

    ``edges`` is a materialised table in which ``event`` depends on ``needs``; events sort in log order. Sorting all
    calls by anchor and step, using the event itself and 0 for non-displaced calls, puts each after its dependencies.
    No such order exists for calls in a cycle or displaced by one, so they are flagged as cyclic and sort last within
    their anchor.
    """
    anchors = _propagate_anchors(edges)
    anchor_lookup = join_side(anchors, _ROW_BYTES)
    paths = stored(
        edges.join(anchor_lookup, "event")
        .join(
            anchor_lookup.withColumnRenamed("event", "needs"),
            ["needs", "anchor"],
            "left_semi",
        )
        .selectExpr("event", "needs", "1L AS length")
        .union(anchors.selectExpr("event", "NULL", "1L"))
    )
    return _compute_steps(paths).join(anchor_lookup, "event")


def _compute_steps(paths: DataFrame) -> DataFrame:
    """Compute each call's minimum ``step`` and its ``is_cyclic`` flag.

    In ``paths``, ``event`` comes at least ``length`` steps after ``needs``, or after its anchor if ``needs`` is null.
    This is Kahn's algorithm with path compression (Miller and Reif, 1985). Each iteration resolves edges to calls with
    no pending dependencies and contracts edges through calls with exactly one, which halves every chain.
    """
    n_pending = paths.filter("needs IS NOT NULL").count()
    prev_n_pending = None
    max_step = F.lit(n_pending + 2).cast("long")
    while n_pending and n_pending != prev_n_pending:
        calls = materialize(_aggregate_paths_by_call(paths))
        edges = paths.join(
            join_side(calls.withColumnRenamed("event", "needs"), _ROW_BYTES), "needs"
        )
        # Cap the length, which in a cycle would otherwise keep doubling while other calls are being resolved.
        contracted_edge = F.col("next.needs"), F.least(
            F.col("length") + F.col("next.length"), max_step
        )
        paths = stored(
            edges.filter("n_open > 1")
            .select("event", "needs", "length")
            .union(edges.filter("n_open = 1").select("event", *contracted_edge))
            .union(
                edges.filter("n_open <= 1").selectExpr("event", "NULL", "length + step")
            )
            .union(calls.selectExpr("event", "NULL", "step"))
        )
        n_pending, prev_n_pending = paths.filter("needs IS NOT NULL").count(), n_pending
    is_cyclic = F.col("n_open") > 0
    step = F.when(is_cyclic, max_step).otherwise(F.col("step"))
    return _aggregate_paths_by_call(paths).select(
        "event", step.alias("step"), is_cyclic.alias("is_cyclic")
    )


def _aggregate_paths_by_call(paths: DataFrame) -> DataFrame:
    return paths.groupBy("event").agg(
        F.expr("count(needs) AS n_open"),
        F.expr("max(length) FILTER (WHERE needs IS NULL) AS step"),
        F.expr("max(struct(needs, length)) AS next"),
    )


def _propagate_anchors(edges: DataFrame) -> DataFrame:
    """Propagate each call's latest dependency to its dependents until the anchors converge.

    A call also inherits its anchor's anchor (pointer jumping), doubling its reach per iteration on a reversed chain.
    """
    candidates = edges.filter("needs >= event").selectExpr(
        "event", "needs AS anchor", "false AS is_known"
    )
    while True:
        latest_anchor = F.max(F.struct("anchor", "is_known")).alias("best")
        anchors = stored(
            candidates.groupBy("event").agg(latest_anchor).select("event", "best.*")
        )
        updates = anchors.filter("NOT is_known").selectExpr("event AS needs", "anchor")
        if updates.isEmpty():
            return anchors.drop("is_known")
        propagated = edges.join(join_side(updates, _ROW_BYTES), "needs").filter(
            "anchor >= event"
        )
        next_anchors = join_side(
            anchors.selectExpr("event AS anchor", "anchor AS further"), _ROW_BYTES
        )
        candidates = (
            anchors.withColumn("is_known", F.lit(True))
            .union(propagated.selectExpr("event", "anchor", "false"))
            .union(
                anchors.join(next_anchors, "anchor").selectExpr(
                    "event", "further", "false"
                )
            )
        )
