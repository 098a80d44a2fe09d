"""Chats with tool calls: link results to calls, order them, check arguments and write canonical JSON."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tandem.llm.common import numbered, stored

# JSON types of arguments, and the types Spark reads them as.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)", "boolean": "BOOLEAN",
         "array": "ARRAY.*", "object": "OBJECT.*"}
CALL = ["conv_id", "call_id"]
# Spark parses JSON texts into at most 16 MB.
LONGEST_ARGUMENTS = 15 << 20


def canonical(json: Column) -> Column:
    """JSON text with sorted keys and no blanks; null if it is not valid JSON."""
    return F.to_json(F.try_parse_json(json))


def quoted(text: Column) -> Column:
    """A text as JSON string; null stays null."""
    whole = F.to_json(F.struct(text.alias("t")))
    return F.when(text.isNotNull(), F.substr(whole, F.lit(6), F.length(whole) - 6))


def json_object(**fields: Column) -> Column:
    """JSON object of fields given as JSON texts, without those that are null."""
    pairs = [F.concat(F.lit(f'"{name}":'), value) for name, value in fields.items()]
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))


def argument_error(arguments: Column, parameters: Column, required: Column) -> Column:
    """First fault of a call's arguments, null if they fit.

    parameters: map of names to JSON types, null for an unknown tool; required: names that must be there.
    """
    types = F.transform_values(F.from_json(arguments, "map<string,variant>"), lambda _, v: F.schema_of_variant(v))
    pattern = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    missing = F.filter(F.coalesce(required, F.array()), lambda name: ~F.array_contains(F.map_keys(types), name))
    unknown = F.array_except(F.map_keys(types), F.map_keys(parameters))
    wrong = F.filter(F.map_keys(types), lambda name: ~F.coalesce(
        F.rlike(types[name], F.concat(F.lit("^"), pattern[parameters[name]], F.lit("$"))), F.lit(True)))

    def first(fault: str, names: Column) -> Column:
        return F.when(F.size(names) > 0, F.concat(F.lit(fault + ": "), F.array_min(names)))

    return (F.when(parameters.isNull(), "unknown tool")
            .when(F.octet_length(arguments) > LONGEST_ARGUMENTS, "arguments are too long to check")
            .when(F.try_parse_json(arguments).isNull() | types.isNull(), "arguments are not a JSON object")
            .otherwise(F.coalesce(first("missing", missing), first("unexpected", unknown), first("wrong type", wrong))))


def call_order(calls: DataFrame) -> DataFrame:
    """Topological order of calls (conv_id, call_id, turn, after), where `after` names the call it builds on.

    Returns conv_id, call_id, ready (the latest turn of the call and all it builds on) and
    depth (how many those are); sorted by both, no call comes before one it builds on. A
    call that builds on a missing one builds on nothing. Calls that build on themselves in
    a circle have a null depth.

    Each round, every call skips to where the call it points at points, so a chain of n
    calls takes log2(n) rounds.
    """
    calls = calls.withColumn("conv_id", F.struct("conv_id"))  # null equals null inside a struct
    known = calls.select("conv_id", F.col("call_id").alias("after"))
    up = calls.join(known, ["conv_id", "after"], "left_semi").select(*CALL, F.col("after").alias("up"))
    state = stored(calls.join(up, CALL, "left").select(
        *CALL, "up", F.col("turn").alias("ready"), F.col("up").isNotNull().cast("long").alias("depth")), "call-order")
    for _ in range(math.ceil(math.log2(state.count() + 1)) + 1):
        if state.where("up is not null").isEmpty():
            break
        target = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"),
                              F.col("ready").alias("r"), F.col("depth").alias("d"))
        moved = state.where("up is not null").join(target, ["conv_id", "up"]).select(
            *CALL, F.col("next").alias("up"), F.greatest("ready", "r").alias("ready"), (F.col("depth") + F.col("d")).alias("depth"))
        state = stored(state.where("up is null").unionByName(moved), "call-order")
    return state.select("conv_id.conv_id", "call_id", "ready", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Chats as ordered canonical JSON messages, one row each: conv_id, position, message, call_id, error.

    messages: conv_id, turn, role, text, and for tools call_id, after, tool and arguments (JSON
    text). An assistant's message with a call_id calls `tool`; a message of role `tool` is
    the result of the call with its call_id. tools: name, parameters (map of names to JSON
    types), required (array of names).

    Messages come in order of turn, each call after the calls it builds on and each
    result right after its call. Faults are named in `error` and nothing is left out:
    results without a call, calls without a result, in a circle or with arguments that do not
    fit (an invalid JSON text is kept as a string). Of calls, or results, that repeat an id
    in a chat, other calls and results link to the one of the earliest turn. The others are
    messages too, after it and with the fault `repeated id`. Null texts are empty. Other
    columns are not read.
    """
    # A chat without an id is a chat too: null equals null inside a struct.
    rows = stored(messages.select(F.struct("conv_id").alias("conv_id"), "role", "call_id", "turn", "text", "after", "tool", "arguments",
                                  F.monotonically_increasing_id().alias("row")), "messages")
    is_call = F.coalesce((F.col("role") == "assistant") & F.col("call_id").isNotNull(), F.lit(False))
    is_result = F.coalesce((F.col("role") == "tool") & F.col("call_id").isNotNull(), F.lit(False))
    # Links and places are found without the texts, which then meet them by row.
    mark = F.xxhash64("text", "after", "tool", "arguments").alias("mark")
    calls = rows.where(is_call).select(*CALL, "turn", "after", mark, "row")
    results = rows.where(is_result).select(*CALL, "turn", "after", mark, "row")

    def earliest(df: DataFrame) -> DataFrame:
        return df.groupBy(*CALL).agg(F.min(F.struct("turn", "mark", "row", "after")).alias("m")).select(*CALL, "m.*")

    first_calls = stored(earliest(calls), "calls")
    first_results = earliest(results).select(*CALL, F.col("row").alias("first_result"))
    order = stored(first_calls.select(*CALL, F.col("turn").alias("call_turn"), F.col("row").alias("first_call")).join(
        call_order(first_calls.select(*CALL, "turn", "after")), CALL), "order")
    base = order.select("conv_id", F.col("call_id").alias("after"), F.col("ready").alias("base_ready"), F.col("depth").alias("base_depth"))
    repeated = F.col("row") != F.col("first_call")
    call_places = calls.join(order, CALL).join(first_results, CALL, "left").join(base, ["conv_id", "after"], "left").select(
        "row", F.when(repeated, F.greatest("ready", "turn", "base_ready")).otherwise(F.col("ready")).alias("ready"),
        F.when(repeated, F.greatest("depth", F.col("base_depth") + 1)).otherwise(F.col("depth")).alias("depth"),
        F.col("turn").alias("place"), F.when(repeated, 3).otherwise(0).alias("kind"), repeated.alias("repeated"),
        F.when(F.col("depth").isNull(), "calls in a circle").when(F.col("first_result").isNull(), "no result").alias("unlinked"))
    repeated, orphan = F.col("row") != F.col("first_result"), F.col("first_call").isNull()
    result_places = results.join(first_results, CALL).join(order, CALL, "left").select(
        "row", F.when(orphan, F.col("turn")).otherwise(F.col("ready")).alias("ready"),
        F.when(orphan, 0).otherwise(F.col("depth")).alias("depth"),
        F.when(orphan, F.col("turn")).otherwise(F.col("call_turn")).alias("place"),
        F.when(repeated, 2).otherwise(1).alias("kind"), repeated.alias("repeated"), F.when(orphan, "no call").alias("unlinked"))

    def with_error(fault: Column) -> Column:
        return F.nullif(F.concat_ws("; ", F.when(F.col("repeated"), "repeated id"), fault), F.lit("")).alias("error")

    # Fields are written in the order of their names. Only arguments are parsed, as parsers refuse very long texts.
    text = F.coalesce("text", F.lit(""))
    call = json_object(arguments=F.coalesce(canonical(F.col("arguments")), quoted(F.col("arguments"))), id=quoted(F.col("call_id")), name=quoted(F.col("tool")))
    call = json_object(content=quoted(text), role=F.lit('"assistant"'), tool_call=call)
    reply = json_object(content=quoted(text), id=quoted(F.col("call_id")), role=F.lit('"tool"'))
    plain = json_object(content=quoted(text), role=quoted(F.col("role")))
    order_by = ["conv_id", "ready", "depth", "place", "call_id", "kind", "turn", "mark"]
    called = rows.where(is_call).join(call_places, "row").join(
        tools.select(F.col("name").alias("tool"), "parameters", "required"), "tool", "left").select(
        *order_by[:-1], mark, call.alias("message"), with_error(F.coalesce(
            argument_error(F.col("arguments"), F.col("parameters"), F.col("required")), "unlinked")))
    replied = rows.where(is_result).join(result_places, "row").select(
        *order_by[:-1], mark, reply.alias("message"), with_error(F.col("unlinked")))
    others = rows.where(~is_call & ~is_result).select(
        "conv_id", F.col("turn").alias("ready"), F.lit(0).cast("long").alias("depth"), F.col("turn").alias("place"), "call_id",
        F.lit(0).alias("kind"), "turn", mark, plain.alias("message"), F.lit(None).cast("string").alias("error"))
    placed = numbered(called.unionByName(replied).unionByName(others), *order_by)
    starts = placed.groupBy("conv_id").agg(F.min("position").alias("start"))
    return placed.join(starts, "conv_id").select(
        "conv_id.conv_id", (F.col("position") - F.col("start")).alias("position"), "message", "call_id", "error")
