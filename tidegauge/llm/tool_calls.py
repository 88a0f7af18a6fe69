"""Convert tool-use conversation logs into linked, ordered, validated and canonical chat messages.

Only DataFrame functions are used. Linking and ordering operate on keys only, and message text is shuffled once.
A conversation is never collected into a single row or task, so there is no limit on its length.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.llm.argument_rules import (
    RULES_SCHEMA,
    canonical_json,
    compile_schema,
    find_violations,
)
from tidegauge.llm.call_order import displaced_calls
from tidegauge.llm.frames import KEY_BYTES, join_side, stored
from tidegauge.operators.joins import broadcast_if_small
from tidegauge.operators.ordering import with_group_position
from tidegauge.operators.reshape import conform_to_schema, union_by_name
from tidegauge.workspace import materialize

MESSAGE_SCHEMA = """
    conv_id long, turn long, role string, text string, tool_call_id string,
    tool_calls array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"""
# Estimated size of a row with two event keys in a broadcast hash table.
_EVENTS_BYTES = 4 * KEY_BYTES


def link_tool_calls(
    messages_df: DataFrame, tool_schemas: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Return one row per text, call and result, with its 0-based conversation ``position`` and canonical ``json``.

    ``messages_df`` is conformed to ``MESSAGE_SCHEMA``: missing columns become null and extra columns are ignored. A row
    is a result if its role is ``tool`` or it has a ``tool_call_id``. ``tool_schemas`` maps each tool name to the JSON
    Schema for its arguments.

    Messages are ordered by turn, except that a call follows the calls it ``depends_on``, and a result immediately
    follows the call with the same id in the same conversation. The other output columns are ``conv_id``, ``turn``,
    ``kind`` (text, call or result), ``call_id``, ``tool`` and ``errors``, which lists the row's validation errors:

    - ``missing_id``, ``no_result``, ``no_call``; and ``duplicate_id`` on all but the first call or result for an id
    - ``unknown_dependency``; and ``cyclic_dependency`` on calls that cannot be ordered because of a cycle
    - ``unknown_tool``, ``malformed_arguments``, and each schema violation as ``path: keyword``

    Invalid rows are kept, but identical rows are deduplicated. Null turns sort first, and ties within a turn are broken
    deterministically. Rows with a null ``conv_id`` form a single conversation. A null role or text becomes JSON null,
    and null arguments become ``{}``. Empty input produces empty output.
    """
    events_df = _explode_events(conform_to_schema(messages_df, MESSAGE_SCHEMA))
    positions_df = _order_and_validate_events(
        materialize(
            events_df.select("event", "kind", "call_id", "depends_on").distinct()
        )
    )
    # A single aggregation deduplicates events and attaches their positions. A join would shuffle the text again.
    combined_df = union_by_name(
        [_serialise_events(events_df, tool_schemas), positions_df]
    )
    return (
        combined_df.groupBy("event")
        .agg(
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in combined_df.columns
                if name != "event"
            )
        )
        .select(
            "event.conv_id",
            "position",
            "event.turn",
            "kind",
            "call_id",
            "tool",
            F.concat("link_errors", "argument_errors").alias("errors"),
            "json",
        )
    )


def _explode_events(messages_df: DataFrame) -> DataFrame:
    """Explode messages into one row per text, call and result, keyed by an ``event`` struct that sorts in log order."""
    message_parts_expr = (
        "concat(array(NULL), coalesce(array_compact(tool_calls), array()))"
    )
    return (
        messages_df.withColumn("digest", F.xxhash64(F.to_json(F.struct("*"))))
        .select("*", F.posexplode(F.expr(message_parts_expr)).alias("part", "call"))
        .withColumn("is_result", F.expr("role <=> 'tool' OR tool_call_id IS NOT NULL"))
        .filter(
            "part > 0 OR is_result OR text != '' OR zeroifnull(array_size(array_compact(tool_calls))) = 0"
        )
        .selectExpr(
            "struct(conv_id, turn, digest, part) AS event",
            "CASE WHEN part > 0 THEN 'call' WHEN is_result THEN 'result' ELSE 'text' END AS kind",
            "IF(part > 0, call.id, tool_call_id) AS call_id",
            "role",
            "IF(part = 0, text, NULL) AS text",
            "call.name AS tool",
            "IF(part > 0, coalesce(call.arguments, '{}'), NULL) AS arguments",
            "array_distinct(array_compact(call.depends_on)) AS depends_on",
        )
    )


def _order_and_validate_events(keys_df: DataFrame) -> DataFrame:
    """Compute each event's ``position`` and ``link_errors``."""
    tool_events_df = keys_df.filter("call_id IS NOT NULL").withColumn(
        "link", F.struct("event.conv_id", "call_id")
    )
    links_df = materialize(_links(tool_events_df))
    events_df = union_by_name(
        [
            _linked_events(links_df),
            _duplicate_and_orphan_events(tool_events_df, links_df),
            keys_df.filter("call_id IS NULL"),
        ]
    )

    is_linked = "(event <=> call OR event <=> result)"
    sort_keys_df = events_df.select(
        "event",
        "event.conv_id",
        F.expr(f"IF({is_linked}, coalesce(anchor, call), event) AS anchor"),
        F.expr(f"IF({is_linked}, zeroifnull(step), 0) AS step"),
        F.expr(f"IF({is_linked} AND step > 0, call, NULL) AS call"),
        F.expr("kind = 'result' AS is_result"),
        _matching_condition_names(
            missing_id="kind != 'text' AND call_id IS NULL",
            duplicate_id=f"call IS NOT NULL AND NOT {is_linked}",
            no_call="call_id IS NOT NULL AND call IS NULL",
            no_result="event = call AND result IS NULL",
            unknown_dependency="event = call AND needs_unknown",
            cyclic_dependency="event = call AND is_cyclic",
        ).alias("link_errors"),
    )
    positions_df = with_group_position(
        sort_keys_df, ["conv_id"], ["anchor", "step", "call", "is_result"]
    )
    return positions_df.select("event", "position", "link_errors")


def _links(tool_events_df: DataFrame) -> DataFrame:
    """Pair the first ``call`` and first ``result`` per conversation and call id, flagging duplicates and orphans."""

    def first_event_per_link(kind: str, *columns: str) -> DataFrame:
        first_event = F.min(F.struct(F.col("event").alias(kind), *columns)).alias(
            "first"
        )
        by_link = tool_events_df.filter(F.col("kind") == kind).groupBy("link")
        return by_link.agg(first_event, F.count("*").alias(f"n_{kind}s")).select(
            "link", "first.*", f"n_{kind}s"
        )

    # Both sides are unique on the join key, so a heavily reused id cannot cause fan-out or skew.
    joined_df = first_event_per_link("call", "depends_on").join(
        first_event_per_link("result").hint("shuffle_hash"), "link", "full"
    )
    has_surplus_expr = "call IS NULL OR n_calls > 1 OR n_results > 1 AS has_surplus"
    return joined_df.selectExpr(
        "link",
        "call",
        "IF(call IS NULL, NULL, result) AS result",
        "depends_on",
        has_surplus_expr,
    )


def _linked_events(links_df: DataFrame) -> DataFrame:
    """Return the first call for each id and its first result, both with the call's dependency order and error flags."""
    calls_df = links_df.filter("call IS NOT NULL")
    dependencies_df = calls_df.select(
        F.col("call").alias("event"), F.explode("depends_on").alias("call_id")
    )
    edges_df = materialize(
        dependencies_df.select(
            "event", F.struct("event.conv_id", "call_id").alias("link")
        )
        .join(calls_df.selectExpr("link", "call AS needs"), "link", "left")
        .select("event", "needs")
    )
    dependency_status_df = stored(
        displaced_calls(edges_df.filter("needs IS NOT NULL"))
        .join(
            edges_df.filter("needs IS NULL")
            .selectExpr("event", "true AS needs_unknown")
            .distinct(),
            "event",
            "full",
        )
        .withColumnRenamed("event", "call")
    )
    return (
        calls_df.join(join_side(dependency_status_df, _EVENTS_BYTES), "call", "left")
        .selectExpr(
            "*",
            "link.call_id",
            "stack(2, 'call', call, 'result', result) AS (kind, event)",
        )
        .filter("event IS NOT NULL")
    )


def _duplicate_and_orphan_events(
    tool_events_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Return events that reuse an id and results with no call. If there are few, a broadcast join avoids a shuffle."""
    invalid_links_df = stored(
        links_df.filter("has_surplus").select("link", "call", "result")
    )
    estimated_bytes = (
        invalid_links_df.agg(
            F.sum(F.octet_length("link.call_id") + _EVENTS_BYTES)
        ).first()[0]
        or 0
    )
    candidates_df = tool_events_df.join(
        broadcast_if_small(invalid_links_df, estimated_bytes), "link"
    )
    return candidates_df.filter("NOT (event <=> call OR event <=> result)")


def _serialise_events(
    events_df: DataFrame, tool_schemas: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Serialise each event to canonical ``json`` and compute its ``argument_errors``."""
    rules_json = json.dumps(
        {name: compile_schema(schema) for name, schema in tool_schemas.items()}
    )
    rules_by_tool = F.explode(
        F.from_json(F.lit(rules_json), f"map<string, {RULES_SCHEMA}>")
    ).alias("tool", "rules")
    rules_df = events_df.sparkSession.range(1, numPartitions=1).select(rules_by_tool)
    events_df = events_df.join(
        broadcast_if_small(rules_df, len(rules_json)), "tool", "left"
    )
    events_df = events_df.withColumn("canonical", canonical_json(F.col("arguments")))

    # Arguments that are not valid JSON are kept as a string. All other keys are listed here in sorted order.
    arguments = F.coalesce(
        F.try_parse_json("canonical"), F.col("arguments").cast("variant")
    )
    call_struct = F.struct(
        arguments.alias("arguments"),
        F.col("call_id").alias("id"),
        F.col("tool").alias("name"),
    )
    result_json = _to_json_object(
        content=F.col("text"), role=F.lit("tool"), tool_call_id=F.col("call_id")
    )
    message_json = (
        F.when(
            F.col("kind") == "call",
            _to_json_object(role=F.col("role"), tool_calls=F.array(call_struct)),
        )
        .when(F.col("kind") == "result", result_json)
        .otherwise(_to_json_object(content=F.col("text"), role=F.col("role")))
    )
    precondition_errors = _matching_condition_names(
        unknown_tool="kind = 'call' AND rules IS NULL",
        malformed_arguments="kind = 'call' AND canonical IS NULL",
    )
    can_validate = F.expr("rules IS NOT NULL AND canonical IS NOT NULL")
    errors = F.when(
        can_validate, find_violations(F.col("canonical"), F.col("rules"))
    ).otherwise(precondition_errors)
    return events_df.select(
        "event",
        "kind",
        "call_id",
        "tool",
        errors.alias("argument_errors"),
        message_json.alias("json"),
    )


def _matching_condition_names(**conditions: str) -> Column:
    return F.array_compact(
        F.array(
            *(F.when(F.expr(condition), name) for name, condition in conditions.items())
        )
    )


def _to_json_object(**fields: Column) -> Column:
    return F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )
