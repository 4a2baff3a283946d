"""Linking the tool calls of chats with their results, as training records.

Calls and results meet by identifier in a join. A call may use the result of an earlier one;
``step`` puts every call behind the one it uses. Arguments are checked against the tool's
parameters, and each call becomes one JSON document with sorted keys and no blanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.sinks.workspace import staged

# JSON types of parameters, by the SQL types that parsed values have.
JSON_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY<.*",
    "object": "OBJECT<.*",
}


def call_steps(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, step)``: 0 for a call that uses no other known call, else one more
    than the call it uses; null for calls that wait for one another in a circle.

    Each round doubles the distance that a call looks back, so the rounds grow with the
    logarithm of the longest chain. A round that settles nothing leaves only circles.
    """
    known = calls.select("conv_id", F.col("call_id").alias("back"))
    links = calls.select("conv_id", "call_id", F.col("uses").alias("back")).join(
        known.withColumn("_known", F.lit(True)), ["conv_id", "back"], "left"
    )
    back = F.when(F.col("_known"), F.col("back"))
    links = staged(links.select("conv_id", "call_id", back.alias("back"), F.when(back.isNotNull(), 1).otherwise(0).alias("step")), "calls")
    open_before = None
    while (still_open := links.where("back IS NOT NULL").count()) not in (0, open_before):
        open_before = still_open
        far = links.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("_far"), F.col("step").alias("_more"))
        links = links.join(far, ["conv_id", "back"], "left")
        step = F.col("step") + F.coalesce("_more", F.lit(0))
        links = staged(links.select("conv_id", "call_id", F.col("_far").alias("back"), step.alias("step")), "calls")
    return links.select("conv_id", "call_id", F.when(F.col("back").isNull(), F.col("step")).alias("step"))


def valid_arguments(arguments: Column, parameters: Column) -> Column:
    """Whether parsed ``arguments`` hold all required ``parameters``, none that is unknown, and
    values of the right types. ``parameters`` is an array of ``(name, type, required)``."""
    values = arguments.try_cast("map<string, variant>")
    patterns = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])

    def fits(p: Column) -> Column:
        kind = F.schema_of_variant(values[p["name"]])
        given = F.map_contains_key(values, p["name"])
        return F.when(given, F.rlike(kind, F.concat(F.lit("^("), patterns[p["type"]], F.lit(")$")))).otherwise(~p["required"])

    names = F.transform(parameters, lambda p: p["name"])
    known = F.forall(F.map_keys(values), lambda name: F.array_contains(names, name))
    return F.coalesce(F.forall(parameters, fits) & known, F.lit(False))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """``(conv_id, call_id, step, status, record)``, one row for each call.

    ``calls`` are ``(conv_id, call_id, turn, name, arguments, uses)``, ``results`` are
    ``(conv_id, call_id, turn, content)``, ``tools`` are ``(name, parameters)``. ``status`` is the
    first that holds of ``circular``, ``unknown_tool``, ``invalid_arguments``, ``no_result`` and
    ``ok``. Of repeated calls or results the earliest counts; rows without an identifier and
    results without a call have no place; arguments that are no JSON object are invalid and null
    in the record. Other columns are not read.
    """
    key = ["conv_id", "call_id"]
    first = F.min(F.struct("turn", "name", "arguments", "uses")).alias("c")
    calls = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*key).agg(first)
    calls = staged(calls.select(*key, "c.*"), "tool-calls")
    answers = results.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*key)
    answers = answers.agg(F.min(F.struct("turn", "content")).alias("answer"))
    tools = tools.where("name IS NOT NULL").groupBy("name").agg(F.min("parameters").alias("parameters"))
    linked = calls.join(call_steps(calls), key).join(answers, key, "left").join(tools, "name", "left")
    linked = linked.withColumn("parsed", F.try_parse_json("arguments"))
    status = (
        F.when(F.col("step").isNull(), "circular")
        .when(F.col("parameters").isNull(), "unknown_tool")
        .when(~valid_arguments(F.col("parsed"), F.col("parameters")), "invalid_arguments")
        .when(F.col("answer").isNull(), "no_result")
        .otherwise("ok")
    )
    record = F.struct("parsed", "call_id", "name", F.col("answer.content").alias("result"), "step", "uses")
    record = F.to_json(record.cast(
        "struct<arguments: variant, call_id: string, name: string, result: string, step: int, uses: string>"
    ), {"ignoreNullFields": "false"})
    return linked.select(*key, "step", status.alias("status"), record.alias("record"))
