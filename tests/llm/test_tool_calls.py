"""Tests for tool call linking and validation. All conversations are synthetic."""

import io
import json
import random
import re
from contextlib import redirect_stdout
from graphlib import CycleError, TopologicalSorter

import pytest

from tests.brute_force import group_rows
from tests.llm.support import EDGE_CASE_TEXTS, create_df, with_conflicting_columns
from tidegauge.llm import call_order
from tidegauge.llm.argument_rules import compile_schema
from tidegauge.llm.tool_calls import MESSAGE_SCHEMA, link_tool_calls

TOOLS = {
    "any": {},
    "book": {
        "type": "object",
        "properties": {
            "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
            "nights": {"type": "integer", "minimum": 1, "exclusiveMaximum": 30},
            "board": {"enum": ["half", None, {"b": 1, "a": 2}]},
            "guests": {
                "type": "array",
                "maxItems": 2,
                "items": {
                    "type": "object",
                    "properties": {"age": {"type": ["number", "null"]}},
                    "required": ["age"],
                },
            },
        },
        "required": ["city"],
        "additionalProperties": False,
    },
}
ARGUMENT_ERRORS = {
    '{"nights": 2.0, "city": "Z\\u00fcrich", "guests": [{"age": null, "x": 1}], "board": {"a": 2, "b": 1}}': [],
    '{"city": "Rome", "board": null, "nights": 29}': [],
    '{"city": "r", "nights": 0}': [
        "$.city: pattern",
        "$.city: minLength",
        "$.nights: minimum",
    ],
    '{"city": null, "nights": 30.5, "board": "x"}': [
        "$.board: enum",
        "$.city: type",
        "$.nights: type",
        "$.nights: exclusiveMaximum",
    ],
    '{"City": "Rome", "nights": "3"}': [
        "$.city: required",
        "$.City: type",
        "$.nights: type",
    ],
    '{"city": "Rome", "guests": [{}, 7, {"age": true}]}': [
        "$.guests: maxItems",
        "$.guests[0].age: required",
        "$.guests[1]: type",
        "$.guests[2].age: type",
    ],
    "[]": ["$: type"],
    "null": ["$: type"],
    None: ["$.city: required"],
    "": ["malformed_arguments"],
    '{"city": "Rome"': ["malformed_arguments"],
    '{"city": "Rome"} and more': ["malformed_arguments"],
    '{"city": "Rome"}, {"city": "Oslo"}': ["malformed_arguments"],
    '{"city": "Rome", "city": "Oslo"}': ["malformed_arguments"],
}


def make_tool_call(call_id, *depends_on, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_assistant_message(conv_id, turn, *tool_calls, text=None):
    return conv_id, turn, "assistant", text, None, list(tool_calls)


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, call_id, None


def collect_linked_messages(spark, rows):
    """Link tool calls and return the messages grouped by conversation and sorted by position."""
    messages = link_tool_calls(
        with_conflicting_columns(create_df(spark, rows, MESSAGE_SCHEMA)), TOOLS
    )
    conversations = group_rows(
        sorted(messages.collect(), key=lambda row: row.position), "conv_id"
    )
    assert not re.search(
        "Python|Arrow|Pandas", messages._jdf.queryExecution().executedPlan().toString()
    )
    for conversation in conversations.values():
        assert [row.position for row in conversation] == list(range(len(conversation)))
        for row in conversation:
            canonical = json.dumps(
                json.loads(row.json),
                sort_keys=True,
                separators=(",", ":"),
                ensure_ascii=False,
            )
            assert row.json == canonical
    return conversations


def test_orders_results_after_calls_and_reports_errors(spark):
    rows = [
        (1, 0, "user", "Book it", None, None),
        *[
            make_assistant_message(
                1,
                1,
                make_tool_call("pay", "find", None),
                None,
                make_tool_call("find"),
                make_tool_call("mail", "gone"),
                text="On it",
            )
        ]
        * 2,
        result(1, 2, "pay"),
        result(1, 3, "find"),
        result(1, 4, "find", "again"),
        result(1, 5, "stray"),
        make_assistant_message(
            1,
            6,
            make_tool_call("find"),
            make_tool_call(None),
            make_tool_call("loop", "loop", name="other"),
        ),
        result(1, 7, None),
        result(2, 0, "find"),
        result(None, None, "x", None),
        make_assistant_message(None, 3, make_tool_call("x")),
        *((3, None, None, text, None, []) for text in EDGE_CASE_TEXTS),
    ]
    conversations = collect_linked_messages(spark, rows)
    assert [(row.kind, row.call_id, *row.errors) for row in conversations[1]] == [
        ("text", None),
        ("text", None),
        ("call", "find"),
        ("result", "find"),
        ("call", "pay"),
        ("result", "pay"),
        ("call", "mail", "no_result", "unknown_dependency"),
        ("result", "find", "duplicate_id"),
        ("result", "stray", "no_call"),
        ("call", "find", "duplicate_id"),
        ("call", None, "missing_id"),
        ("call", "loop", "no_result", "cyclic_dependency", "unknown_tool"),
        ("result", None, "missing_id"),
    ]
    assert [row.errors for row in conversations[2]] == [["no_call"]]
    assert [row.json for row in conversations[None]] == [
        '{"role":"assistant","tool_calls":[{"arguments":{},"id":"x","name":"any"}]}',
        '{"content":null,"role":"tool","tool_call_id":"x"}',
    ]
    assert {json.loads(row.json)["content"] for row in conversations[3]} == set(
        EDGE_CASE_TEXTS
    )


def test_validates_nested_arguments_and_preserves_values(spark):
    cases = dict(enumerate(ARGUMENT_ERRORS))
    rows = [
        make_assistant_message(
            conv_id, 0, make_tool_call("c", name="book", arguments=text)
        )
        for conv_id, text in cases.items()
    ]
    rows += [result(conv_id, 1, "c") for conv_id in cases]
    for conv_id, (call_row, _) in collect_linked_messages(spark, rows).items():
        text, errors = cases[conv_id], ARGUMENT_ERRORS[cases[conv_id]]
        assert call_row.errors == errors, text
        expected = (
            text if errors == ["malformed_arguments"] else json.loads(text or "{}")
        )
        assert json.loads(call_row.json)["tool_calls"][0]["arguments"] == expected


def test_sorts_random_graphs_topologically_and_flags_cycles(spark, many_partitions):
    rng = random.Random(1)
    graphs = [
        {str(i): rng.sample("012345", rng.choice([0, 0, 1, 1, 2])) for i in range(6)}
        for _ in range(150)
    ]
    # Add a long conversation in which only the first call is out of order.
    graphs.append(
        {"0": ["2"], "1": [], "2": []} | {str(i): [str(i - 1)] for i in range(3, 1500)}
    )
    rows = [
        make_assistant_message(conv_id, int(i), make_tool_call(i, *graph[i]))
        for conv_id, graph in enumerate(graphs)
        for i in graph
    ]
    cyclic_count = 0
    for conv_id, messages in collect_linked_messages(spark, rows).items():
        graph, position = graphs[conv_id], {
            row.call_id: row.position for row in messages
        }
        blocked_ids = {
            row.call_id for row in messages if "cyclic_dependency" in row.errors
        }
        assert all(
            position[dependency] < position[i]
            for i in graph.keys() - blocked_ids
            for dependency in graph[i]
        )
        try:
            TopologicalSorter(graph).prepare()
            assert not blocked_ids
        except CycleError as error:
            assert blocked_ids >= set(error.args[1])
            cyclic_count += 1
        if all(int(dependency) < int(i) for i in graph for dependency in graph[i]):
            assert list(position) == list(graph)
    assert 20 < cyclic_count < 130


def test_long_reversed_dependency_chain_converges_in_few_iterations(spark, monkeypatch):
    original_stored = call_order.stored
    stored_dfs = []
    monkeypatch.setattr(
        call_order, "stored", lambda df: stored_dfs.append(df) or original_stored(df)
    )
    rows = [
        *(
            make_assistant_message(1, turn, make_tool_call(str(turn), str(turn + 1)))
            for turn in range(250)
        ),
        make_assistant_message(1, 250, make_tool_call("250")),
    ]
    assert [row.turn for row in collect_linked_messages(spark, rows)[1]] == list(
        range(250, -1, -1)
    )
    assert len(stored_dfs) <= 20


def test_text_is_shuffled_once_when_broadcast_is_disabled(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    create_df(
        spark,
        [make_assistant_message(1, 0, make_tool_call("a")), result(1, 1, "a")],
        MESSAGE_SCHEMA,
    ).write.parquet(str(tmp_path / "log"))
    messages = link_tool_calls(spark.read.parquet(str(tmp_path / "log")), TOOLS)
    with redirect_stdout(io.StringIO()) as plan:
        messages.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    assert (
        sum("json#" in columns or "first#" in columns for columns in exchange_inputs)
        == 1
    )


def test_handles_empty_input_and_missing_tool_columns(spark):
    assert link_tool_calls(create_df(spark, [], MESSAGE_SCHEMA), {}).collect() == []
    (row,) = link_tool_calls(
        create_df(spark, [(1, "hi")], "conv_id long, text string"), {}
    ).collect()
    assert (row.position, row.errors, row.json) == (
        0,
        [],
        '{"content":"hi","role":null}',
    )


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        compile_schema({"properties": {"x": {"oneOf": []}}})
