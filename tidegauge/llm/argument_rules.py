"""Checking JSON values against JSON Schemas with SQL expressions alone.

A schema is flattened into an array of rules, one per subschema, that point to each other by index. The rules are data,
so one expression serves any number of tools. It walks a value level by level, pairing each part with its rule.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

RULES_SCHEMA = """array<struct<
    types: array<string>, options: array<string>, required: array<string>, pattern: string,
    minimum: double, maximum: double, exclusiveMinimum: double, exclusiveMaximum: double,
    minLength: double, maxLength: double, minItems: double, maxItems: double,
    names: array<string>, members: array<int>, others: int, items: int, depth: int>>"""

_TYPES = ["object", "array", "string", "number", "boolean", "null"]
_LIMIT_KEYWORDS = "minimum maximum exclusiveMinimum exclusiveMaximum minLength maxLength minItems maxItems".split()
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "const",
    "required",
    "pattern",
    "properties",
    "additionalProperties",
    "items",
    *_LIMIT_KEYWORDS,
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
}


def compile_schema(schema: Mapping[str, Any] | bool) -> list[dict]:
    """The rules of a schema, its root first. A keyword that would not be checked raises ``ValueError``."""
    rules = []

    def add(schema: Mapping[str, Any] | bool, depth: int) -> int:
        schema = (
            {"type": _TYPES if schema else []} if isinstance(schema, bool) else schema
        )
        if unknown := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
            raise ValueError(f"Unsupported schema keywords: {sorted(unknown)}")
        types = schema.get("type", _TYPES)
        properties = schema.get("properties", {})
        options = [schema["const"]] if "const" in schema else schema.get("enum")
        index = len(rules)
        rule = {
            limit: float(schema[limit]) for limit in _LIMIT_KEYWORDS if limit in schema
        }
        rules.append(rule)
        rule |= {
            "types": [types] if isinstance(types, str) else types,
            "options": (
                None if options is None else [json.dumps(option) for option in options]
            ),
            "required": schema.get("required", []),
            "pattern": schema.get("pattern"),
            "names": list(properties),
            "members": [add(member, depth + 1) for member in properties.values()],
            "others": (
                add(schema["additionalProperties"], depth + 1)
                if "additionalProperties" in schema
                else None
            ),
            "items": add(schema["items"], depth + 1) if "items" in schema else None,
            "depth": depth,
        }
        return index

    add(schema, 0)
    return rules


def canonical_json(text: Column) -> Column:
    """JSON with sorted keys, no spaces and minimal escapes, or null if it is malformed or repeats a key."""
    # The parser ignores what follows the first value. In an array, the next element shows where that value ended.
    marker = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), marker, F.lit("]"))
    )
    return F.when(
        F.try_variant_get(wrapped, "$[1]", "string") == marker,
        F.to_json(F.try_parse_json(text)),
    )


def find_violations(value: Column, rules: Column) -> Column:
    """How a canonical JSON text breaks its rules, as an array of ``path: keyword``, outer parts first."""

    def descend(walk: Column, _: Column) -> Column:
        parts = F.flatten(
            F.transform(
                walk["parts"],
                lambda part: _child_nodes(part, F.get(rules, part["rule"])),
            )
        )
        broken = F.flatten(
            F.transform(
                walk["parts"],
                lambda part: _node_violations(part, F.get(rules, part["rule"])),
            )
        )
        ruled = F.filter(parts, lambda part: part["rule"].isNotNull())
        return F.struct(
            ruled.alias("parts"), F.concat(walk["errors"], broken).alias("errors")
        )

    root = F.array(_make_node(F.lit("$"), value, F.lit(0)))
    start = F.struct(
        root.alias("parts"), F.array().cast("array<string>").alias("errors")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.array_max(rules["depth"])), start, descend
    )["errors"]


def _make_node(path: Column, value: Column, rule: Column) -> Column:
    return F.struct(
        path.alias("path"),
        F.coalesce(value, F.lit("null")).alias("json"),
        rule.alias("rule"),
    )


def _parse_node_as(part: Column, opening: str, data_type: str) -> Column:
    return F.when(
        part["json"].startswith(opening), F.try_parse_json(part["json"]).cast(data_type)
    )


def _child_nodes(part: Column, rule: Column) -> Column:
    def member(entry: Column) -> Column:
        listed = F.get(
            rule["members"],
            (F.array_position(rule["names"], entry["key"]) - 1).cast("int"),
        )
        path = F.concat(part["path"], F.lit("."), entry["key"])
        return _make_node(
            path, F.to_json(entry["value"]), F.coalesce(listed, rule["others"])
        )

    def item(element: Column, index: Column) -> Column:
        return _make_node(
            F.format_string("%s[%d]", part["path"], index),
            F.to_json(element),
            rule["items"],
        )

    members = F.transform(
        F.map_entries(_parse_node_as(part, "{", "map<string, variant>")), member
    )
    return F.coalesce(
        members,
        F.transform(_parse_node_as(part, "[", "array<variant>"), item),
        F.array(),
    )


def _node_violations(part: Column, rule: Column) -> Column:
    value = part["json"]
    number = value.try_cast("double")
    string = _parse_node_as(part, '"', "string")
    n_items = F.array_size(_parse_node_as(part, "[", "array<variant>"))
    kind = (
        F.when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.startswith('"'), "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value == "null", "null")
        .otherwise("number")
    )
    is_allowed_integer = (
        (kind == "number")
        & F.array_contains(rule["types"], "integer")
        & (number == F.rint(number))
    )
    failures = {
        "type": ~F.array_contains(rule["types"], kind) & ~is_allowed_integer,
        "enum": ~F.exists(
            rule["options"], lambda option: canonical_json(option) == value
        ),
        "pattern": rule["pattern"].isNotNull()
        & ~F.regexp_like(string, rule["pattern"]),
        "minimum": rule["minimum"] > number,
        "maximum": rule["maximum"] < number,
        "exclusiveMinimum": rule["exclusiveMinimum"] >= number,
        "exclusiveMaximum": rule["exclusiveMaximum"] <= number,
        "minLength": rule["minLength"] > F.length(string),
        "maxLength": rule["maxLength"] < F.length(string),
        "minItems": rule["minItems"] > n_items,
        "maxItems": rule["maxItems"] < n_items,
    }
    keywords = F.array_compact(
        F.array(*(F.when(failed, keyword) for keyword, failed in failures.items()))
    )
    present = F.coalesce(
        F.map_keys(_parse_node_as(part, "{", "map<string, variant>")), rule["required"]
    )
    missing = F.array_except(rule["required"], present)
    return F.concat(
        F.transform(
            keywords, lambda keyword: F.format_string("%s: %s", part["path"], keyword)
        ),
        F.transform(
            missing, lambda name: F.format_string("%s.%s: required", part["path"], name)
        ),
    )
