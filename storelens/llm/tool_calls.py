"""Tool calls of chats: linked to their results, ordered by what they depend on, validated, and written as canonical JSON.

An assistant's message that calls tools is a JSON object with ``tool_calls``, a list of objects with ``id``, ``name``,
``arguments`` and optionally ``after``, the ids of calls whose results it needs. A message of role ``tool`` is an object
with ``tool_call_id`` and ``content``. Chats may use an id again in later turns: it then stands for the latest call that
has it. Everything runs as joins and column functions; no chat is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.staging import stored

_CALLS = "tool_calls array<struct<id string, name string, arguments variant, after array<string>>>"

#: Spark's names for the types of JSON values, by the names that schemas use.
_TYPES = {
    "string": ("STRING",),
    "integer": ("BIGINT",),
    "number": ("BIGINT", "DECIMAL", "DOUBLE"),
    "boolean": ("BOOLEAN",),
    "array": ("ARRAY",),
    "object": ("OBJECT",),
}


@dataclass(frozen=True)
class Argument:
    kind: str
    required: bool = True


def argument_errors(name: Column, arguments: Column, tools: Mapping[str, Mapping[str, Argument]]) -> Column:
    """What is wrong with a call's arguments, as sorted texts; empty if nothing is."""

    def errors(schema: Mapping[str, Argument]) -> Column:
        found = []
        for argument, rule in sorted(schema.items()):
            kind = F.schema_of_variant(F.try_variant_get(arguments, f"$['{argument}']", "variant"))
            fits = reduce(Column.__or__, [kind.startswith(k) for k in _TYPES[rule.kind]])
            absent = F.lit(f"missing {argument}") if rule.required else F.lit(None)
            found.append(F.when(kind.isNull() | (kind == "VOID"), absent).when(~fits, F.lit(f"{argument} is not {rule.kind}")))
        keys = F.coalesce(F.json_object_keys(F.to_json(arguments)), F.array().cast("array<string>"))
        unknown = F.transform(F.array_except(keys, F.array(*map(F.lit, schema)).cast("array<string>")), lambda k: F.concat(F.lit("unknown "), k))
        return F.array_sort(F.concat(F.array_compact(F.array(*found).cast("array<string>")), unknown))

    known = [F.when(name == tool, errors(schema)) for tool, schema in sorted(tools.items())]
    return F.coalesce(*known, F.array(F.lit("unknown tool")))


def _latest_calls(asking: DataFrame, calls: DataFrame) -> DataFrame:
    """``asking`` (conv_id, turn, id, again, and others) with the call that each row's id stands for, as ``latest`` and ``first``.

    ``latest`` is the last call with the id up to the row's turn, or before that turn if ``again`` holds; ``first`` is the
    first one in the whole chat. Both are NULL if there is none.
    """
    known = calls.where("id is not null").select("conv_id", "turn", "id", "call", F.lit(1).alias("place"))
    rows = known.unionByName(asking.withColumn("place", F.when(F.col("again"), 0).otherwise(2)), allowMissingColumns=True)
    ordered = Window.partitionBy("conv_id", "id").orderBy("turn", "place", "call")
    latest = F.last("call", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.first("call", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.select("*", latest.alias("latest"), first.alias("first")).where("place != 1").drop("call", "place", "again")


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call, level): 0 for calls that wait for none, else one more than the latest they wait for.

    One join for each level. Calls on a cycle, or after one, have no level.
    """
    waits = calls.select("conv_id", "turn", F.col("call").alias("waiting"), F.col("id").alias("own"), F.explode("after").alias("id")).where("id is not null")
    waits = _latest_calls(waits.withColumn("again", F.col("own").eqNullSafe(F.col("id"))).drop("own"), calls)
    needs = waits.select("conv_id", F.col("waiting").alias("call"), F.coalesce("latest", "first").alias("needed")).where("needed is not null").distinct()
    needs = stored(needs, "needs")
    placed = stored(calls.select("conv_id", "call").join(needs, ["conv_id", "call"], "left_anti").withColumn("level", F.lit(0)), "levels")
    level, newest = 0, placed
    while True:
        level += 1
        needs = needs.join(newest.select("conv_id", F.col("call").alias("needed"), F.lit(True).alias("met")), ["conv_id", "needed"], "left")
        waiting = needs.groupBy("conv_id", "call").agg(F.bool_and(F.col("met").isNotNull()).alias("ready"))
        newest = stored(waiting.where("ready").select("conv_id", "call", F.lit(level).alias("level")), "levels")
        if newest.isEmpty():
            return placed
        placed = placed.unionByName(newest)
        needs = stored(needs.where("met is null").drop("met").join(newest.select("conv_id", "call"), ["conv_id", "call"], "left_anti"), "needs")


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping[str, Argument]]) -> DataFrame:
    """One row per tool call and result of ``messages`` (conv_id, turn, role, text), sorted so that every call follows those it needs.

    Returns conv_id, level, turn, call_id, name, status, errors and call_json, an object with sorted keys and no spaces.
    A result belongs to the latest call with its id up to its turn. ``status`` is ``linked``, ``no_result``, ``no_id`` (a
    call without an id, which no result can name), ``cyclic``, ``further_result`` (another result of a call that has one:
    the call again, with that result and its turn) or ``no_call`` (a result whose call is missing: it has no name or level).
    Calls, and results, that are equal in everything count once. Other messages, NULL texts and texts that aren't such JSON
    hold no calls.
    """
    said = messages.select("conv_id", "turn", "role", "text")
    asked = said.where("role = 'assistant' and text like '%tool_calls%'").select("conv_id", "turn", F.explode(F.from_json("text", _CALLS)["tool_calls"]).alias("c"))
    asked = asked.where("c is not null").select("conv_id", "turn", "c.id", "c.name", F.to_json("c.arguments").alias("arguments"), "c.after").distinct()
    whole = F.to_json(F.struct("turn", "id", "name", "arguments", "after"), {"ignoreNullFields": "false"})
    calls = stored(asked.withColumn("call", F.xxhash64(whole)), "calls")  # tells the calls of one chat apart
    answers = said.where("role = 'tool'").select("conv_id", "turn", F.from_json("text", "tool_call_id string, content variant").alias("r")).where("r.tool_call_id is not null")
    answers = answers.select("conv_id", "turn", F.col("r.tool_call_id").alias("id"), F.to_json("r.content").alias("content")).distinct()
    answers = _latest_calls(answers.withColumn("again", F.lit(False)), calls)
    nth = F.row_number().over(Window.partitionBy("conv_id", "id", "latest").orderBy("turn", "content"))
    results = answers.select("conv_id", F.col("latest").alias("call"), F.struct("turn", "id", "content", nth.alias("nth")).alias("result"))

    linked = calls.withColumn("called", F.lit(True)).join(results.hint("shuffle_hash"), ["conv_id", "call"], "full").join(_levels(calls), ["conv_id", "call"], "left")
    linked = linked.withColumns({"id": F.coalesce("id", "result.id"), "anonymous": F.col("id").isNull()})
    arguments = F.coalesce(F.try_parse_json("arguments"), F.parse_json(F.lit("{}")))
    status = (
        F.when(F.col("called").isNull(), "no_call").when(F.col("result.nth") > 1, "further_result").when(F.col("anonymous"), "no_id")
        .when(F.col("level").isNull(), "cyclic").when(F.col("result").isNull(), "no_result").otherwise("linked")
    )
    whole = F.struct(arguments.alias("arguments"), "id", "name", F.try_parse_json("result.content").alias("result"))
    turn = F.when(F.col("called").isNull() | (F.col("result.nth") > 1), F.col("result.turn")).otherwise(F.col("turn"))
    return linked.select(
        "conv_id", "level", turn.alias("turn"), F.col("id").alias("call_id"), "name", status.alias("status"),
        F.when(F.col("called"), argument_errors(F.col("name"), arguments, tools)).alias("errors"),
        F.to_json(whole, {"ignoreNullFields": "false"}).alias("call_json"),
    ).sort("conv_id", "level", "turn", "call_id")
