"""Tool calls in chats: linked to their results, ordered, checked and written as canonical JSON.

Everything is done with DataFrame functions.  Calls and results meet in one
equi-join on conversation and call id, so a conversation that holds a large
share of all rows is still spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotale.session import ensure_checkpoint_dir, run_dir

KEYS = ["conv_id", "call_id"]

# What the type names of a tool's parameters mean for a value's own type.
TYPE_PATTERNS = {
    "string": "^STRING$",
    "integer": "^BIGINT$",
    "number": "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY<",
    "object": "^OBJECT<",
}


def order_calls(calls: DataFrame) -> DataFrame:
    """The ``step`` of each call: one more than the latest call it needs, 0 for calls that need none.

    ``calls`` has conv_id, call_id and ``needs``, an array of call ids of the
    same conversation; ids that are not there, and nulls, are no needs.  Calls
    that need each other in a circle, and calls that need those, have a null
    step.  Returns conv_id, call_id and step.

    Each round places the calls whose needs are all placed.  A need that itself
    waits for a single call is replaced by that call, farther away, so a chain
    of calls halves with every round.  Rounds are written to the shared folder,
    and only what waiting calls still refer to is carried on.
    """
    ensure_checkpoint_dir(calls.sparkSession)
    folder = run_dir(calls.sparkSession, "order_calls")
    nodes = calls.select(*KEYS).distinct()
    needs = calls.select(*KEYS, F.explode("needs").alias("need")).where(F.col("need").isNotNull()).distinct()
    there = needs.join(nodes.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left_semi")
    gaps = there.groupBy(*KEYS).agg(F.collect_list(F.struct("need", F.lit(1).cast("long").alias("gap"))).alias("waits"))
    # ``step`` is the least step that the needs placed so far allow, and final once nothing is waited for.
    state = nodes.join(gaps, KEYS, "left").select(*KEYS, F.lit(0).cast("long").alias("step"), "waits").checkpoint()
    waiting = state.where("waits is not null")
    _write_steps(state.where("waits is null"), folder)
    while not waiting.isEmpty():
        moved = _nearer(waiting, state).checkpoint()
        fresh, waiting = moved.where("waits is null"), moved.where("waits is not null")
        if fresh.isEmpty():
            _write_steps(waiting.withColumn("step", F.lit(None).cast("long")), folder)
            break
        _write_steps(fresh, folder)
        wanted = waiting.select("conv_id", F.explode("waits.need").alias("call_id")).distinct()
        placed = state.where("waits is null").unionByName(fresh).join(wanted, KEYS, "left_semi")
        state = waiting.unionByName(placed).checkpoint()
    return calls.sparkSession.read.schema(nodes.withColumn("step", F.lit(0)).schema).parquet(folder)


def _write_steps(placed: DataFrame, folder: str) -> None:
    placed.select(*KEYS, F.col("step").cast("int").alias("step")).write.mode("append").parquet(folder)


def _nearer(waiting: DataFrame, state: DataFrame) -> DataFrame:
    """``waiting`` with placed needs taken into ``step``, and needs that wait for one call replaced by that call."""
    needs = waiting.select(*KEYS, "step", F.explode("waits").alias("_n")).select(*KEYS, "step", "_n.need", "_n.gap")
    needed = state.select("conv_id", F.col("call_id").alias("need"), F.col("step").alias("_step"), F.col("waits").alias("_waits"))
    only = F.when(F.array_size("_waits") == 1, F.get("_waits", F.lit(0)))
    # The distance doubles for ever within a circle, so it is held below what a long can add up.
    farther = F.least(F.col("gap") + only["gap"], F.lit(1 << 40))
    passed = F.col("_waits").isNull() | only.isNotNull()
    hops = needs.join(needed, ["conv_id", "need"]).select(
        *KEYS,
        F.when(passed, F.greatest("step", F.least(F.col("gap") + F.col("_step"), F.lit(1 << 40)))).otherwise(F.col("step")).alias("step"),
        F.when(only.isNotNull(), only["need"]).when(F.col("_waits").isNotNull(), F.col("need")).alias("need"),
        F.when(only.isNotNull(), farther).otherwise(F.col("gap")).alias("gap"),
    )
    merged = hops.groupBy(*KEYS, "need").agg(F.max("step").alias("step"), F.max("gap").alias("gap"))
    waits = F.collect_list(F.when(F.col("need").isNotNull(), F.struct("need", "gap")))
    return merged.groupBy(*KEYS).agg(F.max("step").alias("step"), waits.alias("waits")).withColumn(
        "waits", F.when(F.array_size("waits") > 0, F.col("waits"))
    )


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, sorted: an array of texts, empty when nothing is.

    ``arguments`` is a variant, null when the text was no JSON; ``parameters``
    is an array of ``struct(name, type, required)``, null for unknown tools.
    """
    is_object = F.schema_of_variant(arguments).startswith("OBJECT<")
    given = F.when(is_object, arguments.cast("map<string,variant>"))
    pattern = F.create_map(*[F.lit(x) for pair in TYPE_PATTERNS.items() for x in pair])

    def check(p: Column) -> Column:
        kind = F.schema_of_variant(F.try_element_at(given, p["name"]))
        absent = kind.isNull() | (kind == "VOID")
        return F.when(absent & p["required"], F.concat(F.lit("missing "), p["name"])).when(
            ~absent & ~F.rlike(kind, F.coalesce(F.try_element_at(pattern, p["type"]), F.lit(""))),
            F.concat(p["name"], F.lit(" is not "), p["type"]),
        )

    unknown = F.transform(
        F.array_except(F.map_keys(given), F.transform(parameters, lambda p: p["name"])), lambda k: F.concat(F.lit("unknown "), k)
    )
    found = F.concat(F.filter(F.transform(parameters, check), lambda e: e.isNotNull()), unknown)
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(F.array_sort(found))
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call, with its result, its place in the order, its errors and its canonical JSON.

    * ``calls``: conv_id, call_id, name, arguments (JSON text), needs (call ids)
    * ``results``: conv_id, call_id, content
    * ``tools``: name, parameters (array of ``struct(name, type, required)``)

    Repeated calls, results and tools of one id count once (the smallest row).
    Rows without conversation or call id are left out.  Returns conv_id,
    call_id, name, step (see :func:`order_calls`), answered, errors and
    ``message``: JSON without white space, keys sorted at every level,
    arguments null when they are no JSON.  Results without a call are dropped.
    """
    known = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    calls = calls.where(known).groupBy(*KEYS).agg(F.min(F.struct("name", "arguments", "needs")).alias("c")).select(*KEYS, "c.*")
    results = results.where(known).groupBy(*KEYS).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    tools = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
    linked = (
        calls.join(results.hint("shuffle_hash"), KEYS, "left")
        .join(order_calls(calls), KEYS)
        .join(tools, "name", "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
    )
    # A variant keeps the keys of its objects sorted, and so does its JSON text.
    parts = {"arguments": F.to_json("parsed"), **{key: F.to_json(F.struct(F.col(c).alias("v"))) for key, c in _TEXTS.items()}}
    return linked.select(
        *KEYS,
        "name",
        "step",
        F.coalesce("answered", F.lit(False)).alias("answered"),
        argument_errors(F.col("parsed"), F.col("parameters")).alias("errors"),
        F.concat(
            F.lit("{"),
            F.array_join(F.array(*[F.concat(F.lit(f'"{key}":'), _value(parts[key], key)) for key in sorted(parts)]), ","),
            F.lit("}"),
        ).alias("message"),
    )


# Text members of the message and the columns they come from.
_TEXTS = {"id": "call_id", "name": "name", "result": "content"}


def _value(json_text: Column, key: str) -> Column:
    """The JSON of one member, ``null`` when there is none."""
    inner = F.regexp_extract(json_text, r'(?s)^\{"v":(.*)\}$', 1) if key in _TEXTS else json_text
    return F.when(json_text.isNull() | (json_text == "{}"), F.lit("null")).otherwise(inner) if key in _TEXTS else F.coalesce(inner, F.lit("null"))
