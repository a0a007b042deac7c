"""Formatting of chats with tool calls as canonical JSON messages.

Calls and their results are found by joining on the call's identifier. A call
may use the result of another one by ``{"$result": "<id>"}`` in its arguments,
so calls are put into topological order: each stands after all it needs, and
each result right after its call. Arguments are checked against the JSON
schema of the tool.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstats.llm.components import connected_components
from fleetstats.llm.tables import saved
from fleetstats.session import ship_package

CALLS = "array<struct<id:string,name:string,arguments:string>>"
KEY = ["conv_id", "call_id"]
#: Linked calls that one task orders at a time.
TASK_CALLS = 20_000
TYPES = {"string": str, "boolean": bool, "object": dict, "array": list, "null": type(None)}


def _is_type(value: object, name: str) -> bool:
    if name in ("integer", "number"):
        number = isinstance(value, (int, float)) and not isinstance(value, bool)
        return number and (name == "number" or value == value // 1)
    return isinstance(value, TYPES.get(name, object))


def schema_error(value: object, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which a value breaks a JSON schema, or None.

    Knows ``type``, ``enum``, ``required``, ``properties``, ``items`` and
    ``additionalProperties: false``. A reference to a result fits any type.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    types = schema.get("type", [])
    types = [types] if isinstance(types, str) else types
    if types and not any(_is_type(value, t) for t in types):
        return f"{at} is not of type {' or '.join(types)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not one of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name} is missing"
        for name, part in value.items():
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name} is unknown"
            if error := schema_error(part, known.get(name, {}), f"{at}.{name}"):
                return error
    if isinstance(value, list):
        for k, part in enumerate(value):
            if error := schema_error(part, schema.get("items", {}), f"{at}[{k}]"):
                return error
    return None


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces, so that equal values give equal text.

    Half of a surrogate pair is no character and stays an escape.
    """
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def _number(text: str) -> float:
    value = float(text)
    if math.isinf(value) or math.isnan(value):
        raise ValueError(f"{text} is no finite number")
    return value


def checked_arguments(name: str, text: str | None, schemas: dict[str, dict]) -> tuple[str, str | None]:
    """The arguments of a call as canonical JSON, and what is wrong with them.

    Text that cannot be read as JSON with finite numbers becomes a JSON string.
    """
    try:
        value = json.loads(text or "null", parse_float=_number, parse_constant=_number)
        error = schema_error(value, schemas[name]) if name in schemas else f"unknown tool {name}"
        return canonical(value), error
    except ValueError:
        return canonical(text), "arguments are not JSON"
    except RecursionError:
        return canonical(text), "arguments are nested too deeply"


def _checked(schemas: dict[str, dict]) -> Column:
    @F.pandas_udf("arguments string, error string")
    def check(names: pd.Series, arguments: pd.Series) -> pd.DataFrame:
        rows = [checked_arguments(n, a, schemas) for n, a in zip(names, arguments)]
        return pd.DataFrame(rows, columns=["arguments", "error"])

    return check("name", "arguments")


def _places(calls: pd.DataFrame) -> pd.DataFrame:
    """Places of calls that come with all that they need, by following the needs."""
    rows = {(r.conv_id, r.call_id): r for r in calls.itertuples(index=False)}
    left = {key: len(r.needs) for key, r in rows.items()}
    users: dict[tuple, list[tuple]] = {}
    for key, r in rows.items():
        for need in r.needs:
            users.setdefault((r.conv_id, need), []).append(key)
    at = {key: (-1 if pd.isna(r.turn) else r.turn, 0) for key, r in rows.items()}
    ready = [key for key, n in left.items() if n == 0]
    for key in ready:
        turn, step = at[key]
        for user in users.get(key, ()):
            at[user] = max(at[user], (turn, step + 1))
            left[user] -= 1
            if left[user] == 0:
                ready.append(user)
    return pd.DataFrame({"conv_id": [k[0] for k in ready], "call_id": [k[1] for k in ready],
                         "turn": pd.array([None if at[k][0] < 0 else at[k][0] for k in ready], "Int64"),
                         "step": [at[k][1] for k in ready]})


def order_calls(calls: DataFrame) -> DataFrame:
    """Give every call a place ``at`` (turn, step) after the calls it needs.

    ``calls`` has ``conv_id``, ``call_id``, ``turn`` (0 or more, or null) and
    ``needs``, an array of ids. A call goes to its own turn or, when it needs a
    later one, to that one's. Calls in a circle and calls that need an unknown
    id get no place. Only calls that are linked by needs go to the same task, so
    a long chat is spread over many.
    """
    node = F.xxhash64(*KEY)
    needs = calls.select(node.alias("a"), "conv_id", F.explode("needs").alias("call_id")).select(
        "a", node.alias("b"))
    groups = saved(connected_components(needs).withColumnRenamed("node", "__node"))
    own = F.struct(F.col("turn").cast("long").alias("turn"), F.lit(0).cast("long").alias("step"))
    rows = calls.join(groups, node == F.col("__node"), "left")
    alone = rows.where("root IS NULL AND size(needs) = 0").select(*KEY, own.alias("at"))
    linked = saved(rows.where("root IS NOT NULL").select(*KEY, "turn", "needs", "root"))
    tasks = linked.count() // TASK_CALLS + 1
    kind = calls.schema["conv_id"].dataType.simpleString()
    placed = (linked.groupBy(F.pmod("root", F.lit(tasks)).alias("task"))
              .applyInPandas(_places, f"conv_id {kind}, call_id string, turn long, step long")
              .select(*KEY, F.struct("turn", "step").alias("at")))
    return alone.unionByName(placed)


def format_chats(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Chats as canonical JSON messages, tool calls linked to their results.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls``
    (a JSON array of ``id``, ``name`` and ``arguments``, or null) and
    ``tool_call_id`` (on rows of role ``tool``). ``schemas`` holds the JSON
    schema of the arguments by tool name.

    Returns one row per message: ``conv_id``, ``turn`` and ``step``, whose
    order is the order of the chat, ``role``, ``call_id``, ``message`` and
    ``problem``. A call and its result are messages of their own. ``problem``
    is null for a message that can be used and otherwise says what is wrong:
    ``tool_calls`` that are no such array (the message keeps its text),
    arguments that break the schema, a call without a result, a result
    without a call, an identifier used again (its first call and result, by
    turn and place, are linked), or needs that cannot be met. Such rows are
    returned all the same. A null text counts as empty; null turns come
    first; calls and results without an identifier are never linked; rows
    that repeat are all returned; an empty table gives an empty result, and
    other columns are not read.
    """
    ship_package(messages.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = messages.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "role", text.alias("text"),
        F.from_json("tool_calls", CALLS).alias("calls"), "tool_calls", "tool_call_id")
    first = F.row_number().over(Window.partitionBy(*KEY).orderBy("turn", "place", "name", "arguments"))
    calls = saved(
        rows.select("conv_id", "turn", F.posexplode("calls").alias("place", "call"))
        .select("conv_id", "turn", "place", F.col("call.id").alias("call_id"), "call.name",
                "call.arguments")
        .withColumn("use", F.when(F.col("call_id").isNull(), 0).otherwise(first))
        .withColumn("needs", F.array_distinct(F.regexp_extract_all(
            F.coalesce("arguments", F.lit("")), F.lit(r'"\$result"\s*:\s*"([^"]*)"'), F.lit(1))))
        .withColumn("checked", _checked(schemas)))
    results = saved(
        rows.where("role = 'tool'")
        .select("conv_id", "turn", F.col("tool_call_id").alias("call_id"), "text")
        .withColumn("use", F.when(F.col("call_id").isNull(), 0).otherwise(F.row_number().over(
            Window.partitionBy(*KEY).orderBy("turn", "text")))))
    linked = saved(calls.where("use = 1").join(order_calls(calls.where("use = 1")), KEY, "left"))
    answered = results.where("use = 1").select(*KEY, F.lit(True).alias("answered"))

    def message(role: str | Column, *fields: Column) -> Column:
        # Fields are given in alphabetical order, as canonical JSON wants them.
        return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})

    plain = rows.where("role IS NULL OR role <> 'tool'").where(
        "text <> '' OR calls IS NULL OR size(calls) = 0").select(
        "conv_id", "turn", F.lit(-1).alias("step"), "role", F.lit(None).cast("string").alias("call_id"),
        message("", F.col("text").alias("content"), F.col("role")).alias("message"),
        F.when(F.col("calls").isNull() & (F.trim("tool_calls") != ""), "calls are not a list of calls")
        .alias("problem"))
    call_text = F.concat(
        F.lit('{"arguments":'), F.col("checked.arguments"), F.lit(","),
        F.substring(F.to_json(F.struct(F.col("call_id").alias("id"), "name",
                                       F.lit("assistant").alias("role"))), F.lit(2), F.lit(1 << 30)))
    asked = (
        calls.join(linked.select(*KEY, "at", F.lit(1).alias("use")), [*KEY, "use"], "left")
        .join(answered.withColumn("use", F.lit(1)), [*KEY, "use"], "left")
        .select("conv_id", F.coalesce("at.turn", "turn").alias("turn"),
                (F.coalesce("at.step", F.lit(0)) * 2).alias("step"), F.lit("assistant").alias("role"),
                "call_id", call_text.alias("message"),
                F.when(F.col("use") == 0, "no identifier")
                .when(F.col("use") > 1, "identifier used again")
                .when(F.col("checked.error").isNotNull(), F.col("checked.error"))
                .when(F.col("at").isNull(), "needs a result that never comes")
                .when(F.col("answered").isNull(), "no result").alias("problem")))
    told = (
        results.join(linked.select(*KEY, "at", F.col("turn").alias("asked"), F.lit(1).alias("use")),
                     [*KEY, "use"], "left")
        .select("conv_id", F.coalesce("at.turn", "asked", "turn").alias("turn"),
                (F.coalesce("at.step", F.lit(0)) * 2 + 1).alias("step"), F.lit("tool").alias("role"),
                "call_id",
                message("tool", F.col("text").alias("content"), F.lit("tool").alias("role"),
                        F.col("call_id").alias("tool_call_id")).alias("message"),
                F.when(F.col("use") == 0, "no identifier")
                .when(F.col("use") > 1, "identifier used again")
                .when(F.col("asked").isNull(), "no call").alias("problem")))
    return plain.unionByName(asked).unionByName(told)
