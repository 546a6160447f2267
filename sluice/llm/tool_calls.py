"""Link tool calls in chats to their results, order and validate them, and write them as canonical JSON.

Everything is a DataFrame or SQL expression, so it runs inside Spark's engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.session import fresh_folder

KEY = ["conv_id", "call_id"]

# Step of a call in or behind a cycle; far above any real one.
NEVER = 1 << 60

# What is wrong with a call's arguments, given its tool's parameters.
PROBLEMS = """
    case when parameters is null then array('unknown tool')
         when given is null then array('arguments are not an object')
         else concat(
             transform(array_except(required, map_keys(given)), name -> concat('missing ', name)),
             filter(transform(map_entries(given), e -> case
                 when not map_contains_key(parameters, e.key) then concat('unknown ', e.key)
                 when not startswith(schema_of_variant(e.value), parameters[e.key])
                     then concat(e.key, ' is not ', parameters[e.key]) end), problem -> problem is not null))
    end"""


def order_calls(spark: SparkSession, calls: DataFrame) -> DataFrame:
    """Topological ``step`` of every call: 0 if it needs no other, else one more than the latest it needs.

    ``calls`` has one row per ``conv_id`` and ``call_id``, with ``needs`` (call
    ids of the same conversation; NULL and unknown ones are ignored).  Calls in
    or behind a cycle have no step and are left out.

    Each pass settles the needs whose step is known and lets the others skip
    over calls that wait for a single call, adding up the distance.  A chain of
    n calls so takes about log2(n) passes.  Only calls that wait for several
    others, one behind the other, take a pass each.
    """
    folder = fresh_folder(spark, "call-order")
    (calls.selectExpr(*KEY, "0L as step", "true as moved",
                      "transform(array_distinct(filter(coalesce(needs, array()), id -> id is not null)), id -> struct(id, 1L as distance)) as waits")
     .write.parquet(f"{folder}/pass=0"))
    waiting = spark.read.parquet(f"{folder}/pass=0")
    n_calls, done = waiting.count(), 0
    while waiting.agg(F.expr("bool_or(moved) and bool_or(size(waits) > 0)")).first()[0]:
        # Settled calls stay in the pass that settled them.
        known = spark.read.parquet(folder).where(f"size(waits) = 0 or pass = {done}")
        done += 1
        _settle(waiting.where("size(waits) > 0"), known, n_calls).write.parquet(f"{folder}/pass={done}")
        waiting = spark.read.parquet(f"{folder}/pass={done}")
    return spark.read.parquet(folder).where(f"size(waits) = 0 and step < {NEVER}").select(*KEY, F.col("step").cast("int").alias("step"))


def _settle(waiting: DataFrame, known: DataFrame, n_calls: int) -> DataFrame:
    """One pass over the calls that still wait.  A distance above the number of calls can only come from a cycle."""
    needed = known.selectExpr("conv_id", "call_id as id", "step as needed_step", "waits as needed_waits")
    return (waiting.selectExpr(*KEY, "step", "inline(waits)").join(needed, ["conv_id", "id"], "left")
            .withColumn("moved", F.expr("coalesce(size(needed_waits), 0) <= 1"))
            .withColumn("next", F.expr("""case when not moved then struct(id, distance)
                                               when size(needed_waits) = 1 then struct(needed_waits[0].id as id, distance + needed_waits[0].distance as distance)
                                          end"""))
            .groupBy(KEY).agg(F.expr("max(greatest(step, if(moved, needed_step + distance, null)))").alias("step"),
                              F.expr("bool_or(moved)").alias("moved"), F.expr("array_sort(collect_list(next))").alias("waits"))
            # Of several ways to the same call the longest counts, which is sorted last.
            .withColumn("waits", F.expr("filter(waits, (wait, i) -> not (wait.id <=> get(waits, i + 1).id))"))
            .withColumn("endless", F.expr(f"exists(waits, wait -> wait.distance > {n_calls})"))
            .selectExpr(*KEY, f"if(endless, {NEVER}, step) as step", "moved", "if(endless, filter(waits, wait -> false), waits) as waits"))


def link_tool_calls(spark: SparkSession, calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call or unclaimed result, ready to be written in order of ``conv_id``, ``step`` and ``turn``.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments``
    (JSON text) and ``needs`` (ids of calls whose results it uses); ``results``
    has ``conv_id``, ``turn``, ``call_id`` and ``content``; ``schemas`` has one
    row per tool parameter: ``name``, ``parameter``, ``type`` (as Spark names
    the types of JSON values: STRING, BIGINT, DECIMAL, BOOLEAN, ARRAY, OBJECT)
    and ``required``.  Other columns are ignored.

    Returns ``conv_id``, ``turn``, ``call_id``, ``name``, ``step``,
    ``answered``, ``problems`` and ``record``: a JSON object without white
    space whose keys, at every depth, are sorted.

    Where an id is repeated in a conversation, its first call and first result
    by turn count.  Calls without an id, or in a conversation without one, are
    kept but have no result and no step.  Malformed arguments are a problem and
    become ``null`` in the record.  Results that answer no call keep their
    content under a NULL name.
    """
    first = lambda rows, *columns: rows.groupBy(KEY).agg(F.min(F.struct("turn", *columns)).alias("first")).select(*KEY, "first.*")
    identified = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    columns = ["name", "arguments", "needs"]
    named = first(calls.where(identified), *columns)
    answers = first(results.where(identified), "content").withColumnRenamed("turn", "result_turn")
    steps = order_calls(spark, named.select(*KEY, "needs"))
    linked = (named.withColumn("called", F.lit(True)).join(answers.hint("shuffle_hash"), KEY, "full").join(steps, KEY, "left")
              .withColumn("turn", F.coalesce("turn", "result_turn")))
    unidentified = calls.where(~identified).select(*KEY, "turn", *columns).withColumn("called", F.lit(True))
    return _validate(linked.unionByName(unidentified, allowMissingColumns=True), schemas)


def _validate(linked: DataFrame, schemas: DataFrame) -> DataFrame:
    tools = (schemas.where("name is not null and parameter is not null").groupBy("name", "parameter")
             .agg(F.min("type").alias("type"), F.max("required").alias("required"))
             .groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("parameter", "type"))).alias("parameters"),
                                  F.sort_array(F.collect_list(F.when(F.col("required"), F.col("parameter")))).alias("required")))
    return (linked.join(tools, "name", "left")
            .withColumn("parsed", F.expr("try_parse_json(arguments)"))
            .withColumn("given", F.expr("try_cast(parsed as map<string, variant>)"))
            .withColumn("problems", F.expr(f"if(called, {PROBLEMS}, array('result without a call'))"))
            .withColumn("record", F.expr("to_json(named_struct('arguments', parsed, 'id', call_id, 'name', name, 'result', content), "
                                         "map('ignoreNullFields', 'false'))"))
            .select("conv_id", "turn", "call_id", "name", "step", F.col("content").isNotNull().alias("answered"), "problems", "record"))
