"""Chat formatting: tool calls joined to their results, in order, checked and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histolog.llm.rows import bind
from histolog.session import materialize

CALL = ["conv_id", "call_id"]
#: A string, a sign, or a number or name of a JSON text.
TOKEN = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|[\[\]{},:]|[^\s"\[\]{},:]++'
NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _plain_number(x):
    """A number without zeros at the end of its fraction; one with an exponent stays as it is."""
    short = F.regexp_replace(F.regexp_replace(x, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(x.rlike("[eE]"), x).when(short == "-0", "0").otherwise(short)


def canonical_json(text):
    """A JSON text without spaces, the names of all its objects sorted; null if it is not valid.

    Numbers keep all their digits: they are sorted as strings, told from others by their first letter.
    """
    marked = lambda t: F.when(t.startswith('"'), F.concat(F.lit('"s'), F.substr(t, F.lit(2)))).when(t.rlike(NUMBER), F.concat(F.lit('"n'), _plain_number(t), F.lit('"'))).otherwise(t)
    unmarked = lambda t: F.when(t.startswith('"s'), F.concat(F.lit('"'), F.substr(t, F.lit(3)))).when(t.startswith('"n'), F.substr(t, F.lit(3), F.length(t) - 3)).otherwise(t)
    tokens = lambda x: F.regexp_extract_all(x, F.lit(TOKEN), F.lit(0))
    sorted_ = lambda all_: F.to_json(F.try_parse_json(F.array_join(F.transform(all_, marked), "")))
    whole = lambda all_: bind(tokens(sorted_(all_)), lambda new: F.when(F.size(new) == F.size(all_), F.array_join(F.transform(new, unmarked), "")))
    return F.when(F.try_parse_json(text).isNotNull(), bind(tokens(text), whole))


def json_type(value):
    """``string``, ``integer``, ``number``, ``boolean``, ``object``, ``array`` or ``null``, of a canonical JSON text."""
    first = F.left(value, F.lit(1))
    kinds = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}
    kind = F.when(value.isNull(), None)
    for sign, name in kinds.items():
        kind = kind.when(first == sign, name)
    return kind.when(value.rlike("[.eE]"), "number").otherwise("integer")


def _chains(needs: DataFrame) -> DataFrame:
    """For each call that needs exactly one other: the ``root`` of its chain and the ``steps`` to there.

    A root needs no call or several.  Each round doubles the steps, so long chains take few
    rounds.  In a cycle there is no root; what is left there is a call of the cycle.
    """
    chains = needs.groupBy(*CALL).agg(F.min("needed").alias("root"), F.count(F.lit(1)).alias("n")).where("n = 1")
    chains = materialize(chains.select(*CALL, "root", F.lit(1).cast("long").alias("steps"), F.lit(True).alias("moved")), "call_chains")
    longest = chains.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach <= longest and not chains.where("moved").isEmpty():
        onward = chains.select("conv_id", F.col("call_id").alias("root"), F.col("root").alias("next"), F.col("steps").alias("more"))
        moved = chains.where("moved").join(onward, ["conv_id", "root"], "left")
        moved = moved.select(*CALL, F.coalesce("next", "root").alias("root"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("next").isNotNull().alias("moved"))
        chains = materialize(moved.unionByName(chains.where("not moved")), "call_chains")
        reach *= 2
    return chains.drop("moved")


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level``: 0 without dependencies, else one more than the highest of them.

    Calls in a cycle, or after one, get a null level.  Dependencies on unknown calls do not count.
    """
    nodes = calls.select(*CALL).distinct()
    needs = calls.select(*CALL, F.explode("depends_on").alias("needed")).distinct()
    needs = materialize(needs.join(nodes.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"]), "call_needs")
    chains = _chains(needs)
    done = materialize(nodes.join(needs, CALL, "left_anti").select(*CALL, F.lit(0).cast("long").alias("level")), "call_level")
    to_root = chains.select("conv_id", F.col("call_id").alias("needed"), "root", "steps")
    waiting = needs.join(chains, CALL, "left_anti").join(to_root, ["conv_id", "needed"], "left")
    waiting = materialize(waiting.select(*CALL, F.coalesce("root", "needed").alias("root"), (F.coalesce("steps", F.lit(0)) + 1).alias("steps")), "call_waiting")
    while not waiting.isEmpty():
        known = waiting.join(done.select("conv_id", F.col("call_id").alias("root"), "level"), ["conv_id", "root"], "left")
        ready = known.groupBy(*CALL).agg(F.max(F.col("level") + F.col("steps")).alias("level"), F.count("level").alias("found"), F.count(F.lit(1)).alias("all"))
        ready = materialize(ready.where("found = all").select(*CALL, "level"), "call_level")
        if ready.isEmpty():
            break
        done = done.unionByName(ready)
        waiting = materialize(waiting.join(ready, CALL, "left_anti"), "call_waiting")
    after = chains.join(done.select("conv_id", F.col("call_id").alias("root"), "level"), ["conv_id", "root"], "left")
    levels = done.unionByName(after.select(*CALL, (F.col("level") + F.col("steps")).alias("level")))
    return levels.unionByName(waiting.select(*CALL, F.lit(None).cast("long").alias("level")).distinct()).withColumn("level", F.col("level").cast("int"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Every call with its result, its place in the order of dependencies, and canonical JSON.

    ``calls``: ``conv_id``, ``call_id``, ``tool``, ``arguments`` (a map of JSON values by name)
    and ``depends_on`` (call ids).  ``results``: ``conv_id``, ``call_id``, ``content``.
    ``schemas``: ``tool``, ``required`` and ``allowed`` (names), and ``types``, the JSON types of
    the allowed names in their order (see ``json_type``; any type where it is null or left out).
    Arguments are ``valid`` if the tool is known, all required names have a value, no other names
    than the allowed ones occur and all values are JSON of their type.  ``message`` is a JSON
    object without spaces, with sorted keys at every depth; a value that is no JSON stands in it as a string.  Calls without an id
    cannot be linked and keep a null result; repeated calls stay; of several results for a
    call the smallest counts.
    """
    answer = results.groupBy("conv_id", "call_id").agg(F.min("content").alias("result"))
    types = F.col("types") if "types" in schemas.columns else F.lit(None).cast("array<string>")
    rule = schemas.groupBy("tool").agg(F.min(F.struct("required", "allowed", types.alias("types"))).alias("rule"))
    rows = calls.select("conv_id", "call_id", "tool", "arguments", "depends_on")
    linked = rows.join(answer, ["conv_id", "call_id"], "left").join(call_levels(rows.where("conv_id is not null and call_id is not null")), ["conv_id", "call_id"], "left").join(rule, "tool", "left")
    quoted = lambda x: F.regexp_extract(F.to_json(F.struct(x.alias("v"))), r"(?s)^\{\"v\":(.*)\}$", 1)
    text = lambda x: F.when(x.isNull(), "null").otherwise(quoted(x))
    names = F.coalesce(F.map_keys("arguments"), F.array().cast("array<string>"))
    value = lambda k: F.struct(k.alias("name"), F.col("arguments")[k].alias("given"), canonical_json(F.col("arguments")[k]).alias("json"))
    due = lambda k: F.get("rule.types", F.array_position("rule.allowed", k).cast("int") - 1)
    fits = lambda kind, due: due.isNull() | (kind == due) | ((kind == "integer") & (due == "number"))
    right = lambda v: v["given"].isNull() | (v["json"].isNotNull() & fits(json_type(v["json"]), due(v["name"])))
    written = lambda v: F.concat(quoted(v["name"]), F.lit(":"), F.coalesce(v["json"], text(v["given"])))
    checked = lambda all_: F.struct(F.forall(all_, lambda v: F.coalesce(right(v), F.lit(False))).alias("right"), F.array_join(F.transform(all_, written), ",").alias("text"))
    linked = linked.withColumn("_arguments", bind(F.transform(F.array_sort(names), value), checked))
    given = F.filter(names, lambda k: F.col("arguments")[k].isNotNull())
    valid = (F.size(F.array_except("rule.required", given)) == 0) & (F.size(F.array_except(names, "rule.allowed")) == 0) & F.col("_arguments.right")
    message = F.concat(F.lit('{"arguments":{'), F.col("_arguments.text"), F.lit('},"id":'), text(F.col("call_id").cast("string")), F.lit(',"result":'), text(F.col("result")), F.lit(',"tool":'), text(F.col("tool")), F.lit("}"))
    return linked.select("conv_id", "call_id", "tool", "level", "result", F.coalesce(valid, F.lit(False)).alias("valid"), message.alias("message"))
