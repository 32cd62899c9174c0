"""Linking tool calls with their results in exported conversations.

Exports list calls and results in any order. Calls are joined with results by
identifier, put after the calls they build on, checked against the tools'
schemas and written as canonical JSON.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.session import stage

_TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "number": (int, float), "integer": int,
}


def _is_type(value, kind: str) -> bool:
    return isinstance(value, _TYPES[kind]) and not (isinstance(value, bool) and kind in ("number", "integer"))


def schema_error(value, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks a JSON schema, or None.

    Knows ``type`` (one or a list), ``enum``, ``required``, ``properties``,
    ``additionalProperties: false``, ``items``, ``minimum`` and ``maximum``.
    """
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_type(value, kind) for kind in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name, item in sorted(value.items()):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name}: not allowed"
            if error := schema_error(item, known.get(name, {}), f"{at}.{name}"):
                return error
    if isinstance(value, list):
        for k, item in enumerate(value):
            if error := schema_error(item, schema.get("items", {}), f"{at}[{k}]"):
                return error
    if isinstance(value, int | float) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at}: out of range"
    return None


def _storable(text: str) -> str:
    """``text`` with halves of surrogate pairs, which UTF-8 cannot hold, written as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value) -> str:
    """JSON with sorted keys and no blanks, so that equal values are equal text."""
    return _storable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _parse(text: str | None):
    def refuse(name: str):
        raise ValueError(f"{name} is not JSON")

    return json.loads(text or "", parse_constant=refuse)


def _records(schemas: dict[str, dict]):
    def run(batches):
        for batch in batches:
            errors, records = [], []
            for row in batch.select(["call_id", "name", "arguments", "result"]).to_pylist():
                error = arguments = None
                try:
                    arguments = _parse(row["arguments"])
                    error = schema_error(arguments, schemas[row["name"]]) if row["name"] in schemas else "unknown tool"
                    record = canonical({"id": row["call_id"], "name": row["name"], "arguments": arguments, "result": row["result"]})
                except (ValueError, RecursionError):
                    error, record = "arguments: not JSON", None
                errors.append(error and _storable(error))
                records.append(record)
            kept = batch.select(["conv_id", "call_id", "name", "depth", "n_calls", "n_results"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(errors, pa.string()), pa.array(records, pa.string())], [*kept.schema.names, "error", "record"])

    return run


def _depths(calls: DataFrame) -> DataFrame:
    """``depth`` of every call: how many calls it builds on, one through another; null inside or behind a cycle.

    Every round follows twice as many steps, so a chain of n calls takes log2(n) rounds.
    """
    ids = calls.select("conv_id", F.col("call_id").alias("parent_id"), F.lit(1).alias("depth"))
    state = stage(
        calls.select("conv_id", "call_id", "parent_id").join(ids, ["conv_id", "parent_id"], "left").select(
            "conv_id", "call_id", F.expr("if(depth is null, null, parent_id)").alias("up"), F.coalesce("depth", F.lit(0)).alias("depth")
        ),
        "tool-call-depths",
    )
    # No chain is longer than its conversation; what goes on after that is a cycle.
    longest, steps = calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0, 1
    while steps <= longest and not state.where("up is not null").isEmpty():
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        state = stage(
            state.join(above, ["conv_id", "up"], "left").select(
                "conv_id", "call_id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            ),
            "tool-call-depths",
        )
        steps *= 2
    return state.select("conv_id", "call_id", F.expr("if(up is null, depth, null)").alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per tool call, sorted so that a call follows those it builds on.

    ``calls (conv_id, call_id, parent_id, name, arguments)`` and ``results
    (conv_id, call_id, result)`` are joined on conversation and call; ``schemas``
    maps tool names to JSON schemas. Returns ``conv_id, call_id, name, depth,
    n_calls, n_results, error, record``. ``record`` is canonical JSON, null if
    the arguments are no JSON; ``error`` tells what is wrong with them. Of
    repeated calls or results the smallest text counts, and ``n_calls`` and
    ``n_results`` tell how many there were. A result without a call has
    ``n_calls`` 0, an unknown parent counts as none, and calls in a cycle have a
    null ``depth`` and come first. Rows without a conversation or call id are
    left out. Other columns are ignored.
    """
    key = ["conv_id", "call_id"]
    calls = stage(
        calls.where("conv_id is not null and call_id is not null").groupBy(*key).agg(
            F.min(F.struct("name", "arguments", "parent_id")).alias("c"), F.count("*").alias("n_calls")
        ).select(*key, "c.*", "n_calls"),
        "tool-calls",
    )
    results = results.where("conv_id is not null and call_id is not null").groupBy(*key).agg(
        F.min("result").alias("result"), F.count("*").alias("n_results")
    )
    linked = calls.join(_depths(calls), key).drop("parent_id").join(results.hint("shuffle_hash"), key, "left").fillna(0, ["n_results"])
    columns = [*key, "name", "arguments", "result", "depth", "n_calls", "n_results"]
    schema = "conv_id bigint, call_id string, name string, depth int, n_calls bigint, n_results bigint, error string, record string"
    records = linked.select(columns).mapInArrow(_records(schemas), schema)
    orphans = results.join(calls, key, "left_anti").selectExpr(
        *key, "string(null) as name", "int(null) as depth", "0L as n_calls", "n_results", "'no call' as error", "string(null) as record"
    )
    return records.unionByName(orphans).orderBy("conv_id", "depth", "call_id")
