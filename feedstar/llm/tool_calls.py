"""Link tool calls in conversations to their results and format them for training.

``messages`` has one row per call or result: ``conv_id, turn, kind`` ("call" or "result"),
``call_id, name, arguments`` (a JSON object) and ``content`` (of a result). A call may use the
result of another one of its conversation by naming it as ``"$<call_id>"`` in its arguments. A
string that names no call there is an ordinary value.

Calls and results are joined on conversation and call id. Every call gets a ``level``: 0 if it
uses no other call, else one more than the highest level it uses. Sorted by level, turn and
id, each call follows all that it needs. Levels are found in rounds of joins, one round per
level, so a conversation is never gathered in one task.

``status`` is "ok", "no result", "invalid" (see ``errors``) or "cycle" (calls that wait for each
other; their level is null). Of rows that repeat a call or a result, the first turn counts.
Rows without conversation or call id are left out, and so are results without a call.
"""

from __future__ import annotations

import json
from collections.abc import Collection

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.session import stage_table

KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
REFERENCE = r'"\$([^"\\]+)"'


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and plain characters: equal values give equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def has_type(value: object, kinds: str | list[str]) -> bool:
    """Whether a value is of the JSON type, or of one of several; types that JSON doesn't have allow nothing."""
    return any(isinstance(value, KINDS.get(kind, ())) and isinstance(value, bool) == (kind == "boolean") for kind in ([kinds] if isinstance(kinds, str) else kinds))


def check_arguments(arguments: str | None, schema: dict | None, calls: Collection[str] = ()) -> tuple[object, list[str]]:
    """The parsed arguments and what is wrong with them, under a schema of ``properties`` and ``required``.

    ``calls`` are the ids that the arguments may refer to. Arguments nested too deeply to be parsed count as no JSON.
    """
    try:
        value = json.loads(arguments or "{}")
        canonical(value)
    except (ValueError, RecursionError):
        return arguments, ["not JSON"]
    if schema is None:
        return value, ["unknown tool"]
    if not isinstance(value, dict):
        return value, ["not an object"]
    properties = schema.get("properties", {})
    errors = [f"missing {k}" for k in schema.get("required", []) if k not in value]
    for k in sorted(value):
        kind = properties.get(k, {}).get("type")
        if k not in properties:
            errors.append(f"unknown {k}")
        elif isinstance(value[k], str) and value[k][:1] == "$" and value[k][1:] in calls:
            continue  # filled in from another call's result
        elif kind and not has_type(value[k], kind):
            errors.append(f"{k} is not of type {kind if isinstance(kind, str) else ' or '.join(kind)}")
    return value, errors


def references(calls: DataFrame) -> DataFrame:
    """``conv_id, used, call_id``: the calls of its conversation that a call uses."""
    keys = calls.select("conv_id", "call_id")
    uses = calls.select("conv_id", "call_id", F.explode(F.array_distinct(F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(REFERENCE), 1))).alias("used"))
    return stage_table(calls.sparkSession, uses.join(keys.select("conv_id", F.col("call_id").cast("string").alias("used")), ["conv_id", "used"]), "call-uses")


def levels(calls: DataFrame, uses: DataFrame) -> DataFrame:
    """``conv_id, call_id, level`` for all calls that do not wait for a cycle."""
    spark = calls.sparkSession
    keys = calls.select("conv_id", "call_id")
    done = stage_table(spark, keys.join(uses, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(0)), "call-levels")
    level, found = 0, done
    while not uses.isEmpty() and not found.isEmpty():
        level += 1
        known = found.select("conv_id", F.col("call_id").alias("used"))
        rest = stage_table(spark, uses.join(known, ["conv_id", "used"], "left_anti"), "call-uses")
        ready = uses.select("conv_id", "call_id").distinct().join(rest, ["conv_id", "call_id"], "left_anti")
        found = stage_table(spark, ready.withColumn("level", F.lit(level)), "call-levels")
        done, uses = done.unionByName(found), rest
    return done


def link_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """``conv_id, level, turn, call_id, status, errors, message``; the message is canonical JSON."""
    usable = messages.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
    call = F.min(F.struct("turn", "name", "arguments")).alias("x")
    calls = stage_table(messages.sparkSession, usable.where("kind = 'call'").groupBy("conv_id", "call_id").agg(call).select("conv_id", "call_id", "x.*"), "calls")
    results = usable.where("kind = 'result'").groupBy("conv_id", "call_id").agg(F.min(F.struct("turn", "content")).alias("result"))

    @F.pandas_udf("errors array<string>, message string")
    def formatted(call_id: pd.Series, name: pd.Series, arguments: pd.Series, content: pd.Series, used: pd.Series) -> pd.DataFrame:
        rows = []
        for i, tool, given, result, calls in zip(call_id, name, arguments, content, used, strict=True):
            value, errors = check_arguments(given, schemas.get(tool), () if calls is None else set(calls))
            rows.append((errors, canonical({"arguments": value, "id": i, "name": tool, "result": result})))
        return pd.DataFrame(rows, columns=["errors", "message"])

    keys = ["conv_id", "call_id"]
    uses = references(calls)
    linked = calls.join(results, keys, "left").join(levels(calls, uses), keys, "left")
    linked = linked.join(uses.groupBy(*keys).agg(F.collect_set("used").alias("used")), keys, "left")
    linked = linked.withColumn("f", formatted(F.col("call_id").cast("string"), "name", "arguments", "result.content", "used"))
    status = F.when(F.col("level").isNull(), "cycle").when(F.size("f.errors") > 0, "invalid").when(F.col("result").isNull(), "no result").otherwise("ok")
    return linked.select("conv_id", "level", "turn", "call_id", status.alias("status"), "f.errors", "f.message")
