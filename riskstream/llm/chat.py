"""Linking of tool calls with their results in chat transcripts, as canonical JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskstream.functions.json import is_object, read_json
from riskstream.llm.storage import Workspace

#: Spark's names of the types that a JSON schema knows; a number is any of the last three.
_TYPE_NAMES = {"string": "STRING", "boolean": "BOOLEAN", "null": "VOID", "array": "ARRAY", "object": "OBJECT"}


def call_depths(calls: DataFrame, work: Workspace) -> DataFrame:
    """``conv_id, call_id, depth`` of calls of which each may name, in ``after``, a call whose result
    it uses: 0 without one, else one more than that call's. Calls on a cycle, and those that build
    on one, have no depth; a call that is not in the conversation counts as none.

    Each round replaces the call looked at by the one that it builds on in turn, twice as far back,
    so a chain of n calls takes about log2(n) joins, by identifier.
    """
    ids = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(1).alias("known"))
    chains = calls.select("conv_id", "call_id", "after").join(ids, ["conv_id", "after"], "left")
    after = F.when(F.col("known") == 1, F.col("after"))
    chains = work.store(chains.select("conv_id", "call_id", after.alias("up"), F.col("known").isNotNull().cast("bigint").alias("depth")))
    total, limit = None, 0
    while True:
        open_calls, limit = chains.where("up is not null").agg(F.count("*")).first()[0], limit + 1
        total = chains.count() if total is None else total
        if not open_calls or 1 << (limit - 1) > total:
            return chains.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))
        higher = chains.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        joined = chains.join(higher, ["conv_id", "up"], "left")
        depth = F.col("depth") + F.coalesce("more", F.lit(0))
        following = work.store(joined.select("conv_id", "call_id", F.col("next").alias("up"), depth.alias("depth")))
        work.drop(chains)
        chains = following


def schema_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with an arguments object, sorted: ``missing:x`` and ``type:x`` by a tool's
    ``parameters`` (array of ``name, type, required`` with JSON schema types), ``unknown:x`` for
    arguments that the tool does not have, ``not an object``, or ``unknown tool`` without parameters."""
    given = F.try_variant_get(arguments, "$", "map<string,variant>")

    def problem(parameter: Column) -> Column:
        value = F.try_element_at(given, parameter["name"])
        kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
        wanted = parameter["type"]
        fits = F.create_map(*(F.lit(x) for pair in _TYPE_NAMES.items() for x in pair))[wanted] == kind
        fits = F.coalesce(fits, F.lit(False)) | ((wanted == "integer") & (kind == "BIGINT"))
        fits |= (wanted == "number") & kind.isin("BIGINT", "DECIMAL", "DOUBLE")
        missing = F.when(parameter["required"], F.concat(F.lit("missing:"), parameter["name"]))
        return F.when(value.isNull(), missing).when(~fits, F.concat(F.lit("type:"), parameter["name"]))

    names = F.transform(parameters, lambda p: p["name"])
    unknown = F.transform(F.array_except(F.map_keys(given), names), lambda name: F.concat(F.lit("unknown:"), name))
    found = F.array_sort(F.array_compact(F.concat(F.transform(parameters, problem), unknown)))
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(~is_object(arguments), F.array(F.lit("not an object")))
        .otherwise(found)
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call, in an order in which each follows what it builds on.

    ``calls``: ``conv_id, turn, call_id, after, tool, arguments`` (JSON text); ``results``:
    ``conv_id, turn, call_id, content``; ``tools``: ``tool, parameters`` as in ``schema_errors``.
    Returned are ``conv_id, call_id, turn, depth`` (see ``call_depths``), ``errors`` (see
    ``schema_errors``), ``answered``, and ``message``: the call with its arguments and result as JSON
    without white space and with sorted names.

    Of calls, or results, that share an identifier in a conversation the first counts, by turn and
    then by content. Rows without a conversation or identifier are left out, results without a call
    too. A conversation may be of any length: rows are joined by identifier and sorted over the
    whole table by conversation and depth.
    """
    work = Workspace(calls.sparkSession, "tool-calls")
    key = ["conv_id", "call_id"]
    first = F.struct("turn", "tool", "arguments", "after")
    calls = calls.dropna(subset=key).groupBy(*key).agg(F.min(first).alias("call")).select(*key, "call.*")
    calls = work.store(calls)
    results = results.dropna(subset=key).groupBy(*key).agg(F.min(F.struct("turn", "content")).alias("result"))
    linked = calls.join(results, key, "left").join(call_depths(calls, work), key).join(tools, "tool", "left")
    linked = linked.select("*", read_json(F.col("arguments")).alias("read"))
    message = F.struct(
        F.coalesce("read", F.col("arguments").cast("variant")).alias("arguments"),
        F.col("call_id").alias("id"),
        F.col("tool").alias("name"),
        F.col("result.content").alias("result"),
    )
    linked = linked.select(
        *key,
        "turn",
        "depth",
        schema_errors(F.col("read"), F.col("parameters")).alias("errors"),
        F.col("result").isNotNull().alias("answered"),
        F.to_json(message, {"ignoreNullFields": "false"}).alias("message"),
    )
    order = ["conv_id", "depth", "turn", "call_id"]
    return linked.repartitionByRange(*order).sortWithinPartitions(*order)
