"""Format chats with tool calls: link results, order calls, check arguments.

An assistant turn may hold JSON ``{"tool_calls": [{"id", "name", "arguments"}]}``
and a turn of role ``tool`` holds ``{"tool_call_id", "content"}``.  An argument
that is the text ``$`` and the id of a call in the same conversation stands for
the result of that call; any other text is just text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.session import materialize

_CALLS = "array<struct<id: string, name: string, arguments: variant>>"
#: Kinds of JSON values as schemas name them, and what Spark calls them.
_KINDS = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL.*|DOUBLE", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def _problem(when: Column, text: Column) -> Column:
    return F.when(when, text)


def _levels(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """Level of each call: 0, or one more than the highest of the calls it needs.

    Each step settles the calls whose needs are all settled, so it takes as many
    steps as the longest chain; calls on a cycle get no level.
    """
    waiting = materialize(needs)
    done = materialize(calls.join(waiting, ["conv", "call"], "left_anti").select("conv", "call", F.lit(0).alias("level")))
    every = done
    while not waiting.isEmpty():
        settled = every.select("conv", F.col("call").alias("needed"), "level")
        ready = waiting.join(settled, ["conv", "needed"], "left").groupBy("conv", "call")
        ready = ready.agg((F.max("level") + 1).alias("level"), F.count_if(F.col("level").isNull()).alias("open")).where("open = 0")
        ready = materialize(ready.select("conv", "call", "level"))
        if ready.isEmpty():
            break
        every = every.unionByName(ready)
        waiting = materialize(waiting.join(ready, ["conv", "call"], "left_anti"))
    return every


def _argument_problems(calls: DataFrame, needs: DataFrame, schemas: DataFrame) -> DataFrame:
    """Problems of each call's arguments against the parameters of its tool; ``needs`` are the references."""
    rules = schemas.select(F.col("tool").alias("name"), "parameter", "type", "required").dropDuplicates(["name", "parameter"])
    given = calls.select("conv", "call", "name", F.explode(F.expr("cast(arguments as map<string, variant>)")).alias("parameter", "value"))
    given = given.select("conv", "call", "name", "parameter", F.expr("schema_of_variant(value)").alias("kind"), F.expr("try_variant_get(value, '$', 'string')").alias("text"))
    named = F.when(F.col("text").startswith("$") & (F.col("kind") == "STRING"), F.expr("substr(text, 2)"))
    given = given.withColumn("needed", named).join(needs.withColumn("refers", F.lit(True)), ["conv", "call", "needed"], "left")
    # A reference takes the type of the result it stands for.
    right = F.coalesce("refers", F.lit(False))
    for name, pattern in _KINDS.items():
        right = right | ((F.col("type") == name) & F.col("kind").rlike(f"^({pattern})$"))
    checked = given.join(rules, ["name", "parameter"], "left").withColumn(
        "problem",
        F.when(F.col("type").isNull(), F.concat(F.lit("unknown argument "), "parameter")).when(~right, F.concat(F.lit("wrong type of "), "parameter")),
    )
    wanted = calls.select("conv", "call", "name").join(rules.where("required"), "name").select("conv", "call", "parameter")
    missing = wanted.join(given, ["conv", "call", "parameter"], "left_anti").withColumn("problem", F.concat(F.lit("missing argument "), "parameter"))
    tools = rules.select("name").distinct()
    strange = calls.join(tools, "name", "left_anti").select("conv", "call", F.concat(F.lit("unknown tool "), F.coalesce("name", F.lit("?"))).alias("problem"))
    return checked.join(tools, "name", "left_semi").where("problem is not null").select("conv", "call", "problem").union(missing.select("conv", "call", "problem")).union(strange)


def format_tool_chats(turns: DataFrame, schemas: DataFrame) -> DataFrame:
    """Messages of all conversations in order, as canonical JSON.

    ``turns`` has conv_id, turn, role and text; ``schemas`` has a row (tool,
    parameter, type, required) for each parameter of each tool.

    Returns ``conv_id``, the order columns ``turn``, ``level``, ``call_index``
    and ``part``, then ``call_id``, ``json`` (keys sorted, no white space) and
    ``problems``.  Sorted by the order columns, calls of one turn stand after
    those whose results they use, and each result follows its call at once.
    ``problems`` is empty for a sound message.  It names wrong arguments, a
    missing result, a second use of an id, a result without a call, and calls
    that wait for each other; their level is null.  Text
    that is not valid JSON is an ordinary message; null text is null content.
    Turns without a conversation are left out, repeated turns count once, an
    empty table gives no messages, and other columns play no part.
    """
    turns = turns.select(F.col("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"), "role", F.col("text").cast("string").alias("text"))
    turns = turns.where("conv is not null").distinct()
    parsed = F.when(F.ltrim("text").startswith("{"), F.expr("try_parse_json('[' || text || ']')"))
    # Inside brackets, text after the JSON makes it invalid, and a second value shows.
    parsed = F.when(F.try_variant_get(parsed, "$[1]", "string").isNull(), F.try_variant_get(parsed, "$[0]", "variant"))
    turns = turns.withColumn("body", F.when(F.col("role").isin("assistant", "tool"), parsed))
    turns = turns.withColumn("calls", F.when(F.col("role") == "assistant", F.expr(f"try_variant_get(body, '$.tool_calls', '{_CALLS}')")))
    answer = F.when(F.col("role") == "tool", F.expr("try_variant_get(body, '$.tool_call_id', 'string')"))
    turns = turns.withColumn("answers", answer)

    plain = turns.where("(calls is null or size(calls) = 0) and answers is null").select(
        "conv", "turn", F.lit(0).alias("level"), F.lit(0).alias("call_index"), F.lit(0).alias("part"), F.lit(None).cast("string").alias("call"),
        F.to_json(F.struct(F.col("text").alias("content"), "role"), {"ignoreNullFields": "false"}).alias("json"), F.array().cast("array<string>").alias("problems"),
    )

    made = turns.where("size(calls) > 0").select("conv", "turn", F.posexplode("calls").alias("call_index", "c"))
    made = made.select("conv", "turn", "call_index", F.coalesce("c.id", F.lit("")).alias("call"), F.col("c.name").alias("name"), F.col("c.arguments").alias("arguments"))
    made = materialize(made.withColumn("arguments", F.expr("to_json(arguments)"))).withColumn("arguments", F.expr("parse_json(arguments)"))
    firsts = made.groupBy("conv", "call").agg(F.min(F.struct("turn", "call_index")).alias("first"))
    made = made.join(firsts, ["conv", "call"]).withColumn("again", F.struct("turn", "call_index") != F.col("first")).drop("first")
    calls = made.where("not again")

    values = F.expr("map_values(cast(arguments as map<string, variant>))")
    texts = calls.select("conv", "call", F.explode(values).alias("value")).select("conv", "call", F.expr("try_variant_get(value, '$', 'string')").alias("text"))
    needs = texts.where("text like '$%'").select("conv", "call", F.expr("substr(text, 2)").alias("needed")).distinct()
    needs = materialize(needs.join(calls.select("conv", F.col("call").alias("needed")), ["conv", "needed"], "left_semi"))
    levels = _levels(calls.select("conv", "call"), needs)
    faults = _argument_problems(calls, needs, schemas).groupBy("conv", "call").agg(F.sort_array(F.collect_set("problem")).alias("faults"))

    content = F.expr("to_json(variant_get(body, '$.content'))")
    results = turns.where("answers is not null").select("conv", F.col("answers").alias("call"), F.struct("turn", content.alias("content")).alias("result"))
    results = results.groupBy("conv", "call").agg(F.min("result").alias("result"))

    linked = made.join(levels, ["conv", "call"], "left").join(faults, ["conv", "call"], "left")
    linked = linked.join(results.hint("shuffle_hash"), ["conv", "call"], "full")
    orphan = F.col("name").isNull() & F.col("turn").isNull()
    problems = F.array_compact(
        F.concat(
            F.when(F.col("again"), F.array().cast("array<string>")).otherwise(F.coalesce("faults", F.array().cast("array<string>"))),
            F.array(
                _problem(F.col("again"), F.lit("id used before")),
                _problem(F.col("result").isNull() & ~F.col("again"), F.lit("no result")),
                _problem(orphan, F.lit("result without call")),
                _problem(F.col("level").isNull() & ~orphan, F.lit("waits for a call that never comes first")),
            ),
        )
    )
    text = lambda value: F.coalesce(F.to_json(F.array(value), {"ignoreNullFields": "false"}).substr(F.lit(2), F.length(F.to_json(F.array(value))) - 2), F.lit("null"))
    call_json = F.concat(F.lit('{"arguments":'), F.coalesce(F.expr("to_json(arguments)"), F.lit("null")), F.lit(',"id":'), text(F.col("call")), F.lit(',"name":'), text(F.col("name")), F.lit(',"role":"assistant"}'))
    result_json = F.concat(F.lit('{"content":'), F.coalesce("result.content", F.lit("null")), F.lit(',"role":"tool","tool_call_id":'), text(F.col("call")), F.lit("}"))
    parts = F.array(
        F.when(~orphan, F.struct(F.lit(0).alias("part"), call_json.alias("json"))),
        F.when(F.col("result").isNotNull() & ~F.coalesce("again", F.lit(False)), F.struct(F.lit(1).alias("part"), result_json.alias("json"))),
    )
    linked = linked.select(
        "conv", F.coalesce("turn", "result.turn").alias("turn"), F.when(orphan, 0).otherwise(F.col("level")).alias("level"),
        F.coalesce("call_index", F.lit(0)).alias("call_index"), "call", problems.alias("problems"), F.explode(F.array_compact(parts)).alias("p"),
    ).select("conv", "turn", "level", "call_index", "p.part", "call", "p.json", "problems")
    return plain.unionByName(linked).withColumnsRenamed({"conv": "conv_id", "call": "call_id"})
