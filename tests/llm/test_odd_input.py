"""Rows and columns that once stopped a job or changed without need."""

import json
import random

from forumlens.llm.line_chunks import remove_repeated_chunks
from forumlens.llm.repeated_bytes import remove_repeated_bytes
from forumlens.llm.source_mixing import mix_sources
from forumlens.llm.tool_calls import link_tool_calls, schema_error


def without_repeated_pairs(texts):
    """Lines left when every pair of neighbouring lines that an earlier place holds is taken out."""
    lines = [t.split("\n") for t in texts]
    first = {}
    for doc, own in enumerate(lines):
        for k, pair in enumerate(zip(own, own[1:], strict=False)):
            first.setdefault(pair, (doc, k))
    left = []
    for doc, own in enumerate(lines):
        gone = set()
        for k, pair in enumerate(zip(own, own[1:], strict=False)):
            at, line = first[pair]
            if (at, line) != (doc, k):
                gone |= set(range(max(k, line + 2) if at == doc else k, k + 2))
        left.append("\n".join(x for k, x in enumerate(own) if k not in gone))
    return left


def test_chunks_and_pairs_remove_every_repeated_passage(spark):
    rng = random.Random(4)
    passages = [[f"p{i} {j}" for j in range(rng.randint(2, 25))] for i in range(40)]
    texts = []
    for doc in range(400):
        parts = [rng.choice(passages) if rng.random() < 0.4 else [f"own {doc} {k}"] * rng.choice([1, 1, 1, 4]) for k in range(12)]
        texts.append("\n".join(line for part in parts for line in part[rng.randint(0, 1) :]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in remove_repeated_chunks(docs).collect()}
    assert [got[k] for k in range(len(texts))] == without_repeated_pairs(texts)


def test_input_columns_may_have_any_name(spark):
    names = ["row_key", "marks", "removed_id", "n", "line", "key", "doc", "hash", "parts", "cdf", "at", "_hash", "_parts", "a.b", "rate"]
    schema = "doc_id bigint, text string, source string, copy int, " + ", ".join(f"`{c}` string" for c in names)
    rows = [(i, "one\ntwo\nthree", "s", 7, *names) for i in range(30)]
    docs = spark.createDataFrame(rows, schema)
    lines = remove_repeated_chunks(docs)
    assert lines.columns == [*docs.columns, "n_removed_lines"]
    assert sorted(lines.collect())[1] == (1, "", "s", 7, *names, 3)
    mixed = mix_sources(docs)
    assert mixed.columns == ["doc_id", "text", "source", *names, "copy"]
    assert all(r[3:-1] == tuple(names) and r.copy >= 1 for r in mixed.collect())


def test_a_row_given_twice_is_repeated_text(spark):
    text = " ".join(map(str, range(200)))
    rows = remove_repeated_bytes(spark.createDataFrame([(1, text), (1, text), (2, "x" * 199)], "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.n_removed, r.n_spans) for r in rows) == [(1, len(text), 1), (1, len(text), 1), (2, 0, 0)]


def test_arguments_that_utf8_cannot_hold_and_types_in_lists(spark):
    # The calls are made up for this test.
    schemas = {"f": {"properties": {"x": {"type": ["integer", "null"]}}, "additionalProperties": False}}
    arguments = ['{"x": null}', '{"x": 3}', '{"x": "\\ud800"}', '{"\\udfff": 1}']
    calls = spark.createDataFrame([(1, str(k), None, "f", a) for k, a in enumerate(arguments)], "conv_id bigint, call_id string, parent_id string, name string, arguments string")
    results = spark.createDataFrame([], "conv_id bigint, call_id string, result string")
    got = {r.call_id: r for r in link_tool_calls(calls, results, schemas).collect()}
    assert [got[k].error for k in "0123"] == [None, None, "arguments.x: not of type integer or null", "arguments.\\udfff: not allowed"]
    assert [json.loads(got[str(k)].record)["arguments"] for k in range(4)] == [json.loads(a) for a in arguments]
    assert schema_error(True, {"type": ["integer", "string"]}) == "arguments: not of type integer or string"
    assert link_tool_calls(calls.limit(0), results, schemas).count() == 0
