"""Tool calls of chats, linked with their results and written as canonical JSON.

Calls and results are joined by their identifier within the conversation. A call
that uses results of other calls comes after them: its level is one more than
the highest of theirs. Arguments are checked against the tool's JSON schema.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from math import isfinite

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from errorscope.llm.common import cut_lineage

KINDS = {"string": str, "object": dict, "array": list, "boolean": bool, "null": type(None), "integer": int, "number": (int, float)}


def is_kind(value, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return kind in KINDS and isinstance(value, KINDS[kind])


def finite(number: str) -> float:
    """The number, unless it is none or too large to be written again."""
    value = float(number)
    if not isfinite(value):
        raise ValueError(number)
    return value


def checked_arguments(text: str | None, schema: dict) -> tuple[object, str | None]:
    """The parsed arguments and their first problem. Arguments that cannot be
    parsed, or not be written as JSON again, stay text."""
    try:
        value = json.loads(text or "", parse_float=finite, parse_constant=finite)
        problem = next(violations(value, schema), None)
        canonical_json(value).encode()
        return value, problem
    except RecursionError:
        return text, "arguments are nested too deeply"
    except UnicodeEncodeError:
        return text, "arguments hold half a character"
    except ValueError:
        return text, "arguments are not JSON"


def violations(value, schema: dict, at: str = "$") -> Iterator[str]:
    """What in a parsed JSON value contradicts the schema.

    Knows type (one or a list), enum, required, properties, additionalProperties
    (true or false), items, minimum, maximum and maxLength. No value is of a type
    that JSON schemas don't have.
    """
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(is_kind(value, kind) for kind in kinds):
        yield f"{at} is not of type {' or '.join(kinds)}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{at} is not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        yield from (f"{at}.{name} is missing" for name in schema.get("required", ()) if name not in value)
        for name in sorted(value):
            if name in known:
                yield from violations(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                yield f"{at}.{name} is not known"
    elif isinstance(value, list):
        for i, item in enumerate(value):
            yield from violations(item, schema.get("items", {}), f"{at}[{i}]")
    elif isinstance(value, str):
        if len(value) > schema.get("maxLength", len(value)):
            yield f"{at} is too long"
    elif isinstance(value, int | float) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        yield f"{at} is out of range"


def canonical_json(value) -> str:
    """Keys in order, no spaces, characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for a call that needs no other, else one more
    than the highest level it needs. Calls that wait for each other, or for a call
    that doesn't exist, have no row."""
    key = ["conv_id", "call_id"]
    needs = cut_lineage(calls.select(*key, F.explode("uses").alias("needed")).distinct())
    known = cut_lineage(calls.select(*key).join(needs.select(*key).distinct(), key, "left_anti").withColumn("level", F.lit(0)))
    fresh, done = known, known
    while not fresh.isEmpty():
        levels = done.select("conv_id", F.col("call_id").alias("needed"), "level")
        ready = (needs.join(levels, ["conv_id", "needed"], "left").groupBy(*key)
                 .agg(F.count("*").alias("n"), F.count("level").alias("n_done"), (F.max("level") + 1).alias("level"))
                 .where("n = n_done").drop("n", "n_done"))
        fresh = cut_lineage(ready)
        needs = cut_lineage(needs.join(fresh, key, "left_anti"))
        done = done.union(fresh)
    return done


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each call and each result without a call.

    `calls` has conv_id, turn, call_id, name, arguments (JSON text) and uses (the
    call_ids whose results it needs), `results` conv_id, call_id and content.
    Returns (conv_id, turn, call_id, level, problem, message): by conv_id, level,
    turn and call_id the calls of a conversation are in an order that respects
    what they use. `message` is the canonical JSON of the call with its result
    (null if there is none), and `problem` is null for a sound call. Of several
    calls or results with one identifier the least one counts. Rows without a
    conversation or an identifier are left out.
    """
    key = ["conv_id", "call_id"]
    one = lambda df, *columns: (df.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*key)
                                .agg(F.min(F.struct(*columns)).alias("least")).select(*key, "least.*"))
    calls = cut_lineage(one(calls, "turn", "name", "arguments", "uses"))
    linked = (calls.withColumn("called", F.lit(True)).join(call_levels(calls), key, "left")
              .join(one(results, "content"), key, "full")
              .select(*key, "turn", "level", "called", "name", "arguments", "content"))

    def write(row: dict) -> tuple[str | None, str]:
        problem, arguments = None, row["arguments"]
        if not row["called"]:
            problem = "a result without a call"
        elif row["name"] not in schemas:
            problem = "unknown tool"
        else:
            arguments, problem = checked_arguments(arguments, schemas[row["name"]])
            if problem is None and row["level"] is None:
                problem = "uses a call that never ends"
            elif problem is None and row["content"] is None:
                problem = "no result"
        return problem, canonical_json({"id": row["call_id"], "name": row["name"], "arguments": arguments, "result": row["content"]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [write(row) for row in batch.select(["call_id", "level", "called", "name", "arguments", "content"]).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "turn", "call_id", "level")),
                 pa.array([p for p, _ in rows], pa.string()), pa.array([m for _, m in rows], pa.string())],
                ["conv_id", "turn", "call_id", "level", "problem", "message"])

    return linked.mapInArrow(run, StructType([*(linked.schema[c] for c in ("conv_id", "turn", "call_id", "level")),
                                              StructField("problem", StringType()), StructField("message", StringType())]))
