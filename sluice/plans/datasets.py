"""Object-store listing jobs: bucket listings, complete runs, readiness, run objects.

The listing records every object producers land, including rewrites of one key
and repeated runs.  These jobs answer the questions a consumer asks before it
reads: which objects exist now, which runs are complete, which hours have all
inputs, and which pages belong to a run -- each as one grouped Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.time import truncate
from sluice.operators import intervals as iv
from sluice.operators import relational as rel
from sluice.sources.tables import read_table

# Producers the readiness job waits on unless told otherwise.
DEFAULT_REQUIRED = ("counts_per_year_14", "paged_ingest_25")


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_objects")


def current_entries(entries: DataFrame) -> DataFrame:
    """One entry per ``(bucket, object_key)``: the latest ``modified_at``, then the highest ``object_id``.

    An aggregate of the greatest ``(modified_at, object_id, ...)`` struct, so a
    key listed many times is reduced map-side before the shuffle.
    """
    others = [c for c in entries.columns if c not in ("bucket", "object_key", "modified_at", "object_id")]
    best = F.max(F.struct("modified_at", "object_id", *others)).alias("_e")
    picked = entries.groupBy("bucket", "object_key").agg(best)
    return picked.select("bucket", "object_key", *[F.col(f"_e.{c}").alias(c)
                                                   for c in ["modified_at", "object_id", *others]])


def bucket_listing(spark: SparkSession, tables_dir: str, bucket: str = "datasets", prefix: str = "",
                   recursive: bool = True) -> DataFrame:
    """Objects of a bucket under a prefix with size and modification time; empty objects left out."""
    entries = listing(spark, tables_dir).where(F.col("bucket") == bucket)
    if prefix:
        entries = entries.where(F.col("object_key").startswith(prefix))
    if not recursive:
        entries = entries.where(~F.substring(F.col("object_key"), len(prefix) + 1, 1 << 30).contains("/"))
    current = current_entries(entries).where(F.col("size_bytes") > 0)
    return current.select(F.concat_ws("/", "bucket", "object_key").alias("path"),
                          F.col("size_bytes").alias("length"), F.col("modified_at").alias("modificationTime"))


def complete_runs(entries: DataFrame) -> DataFrame:
    """Runs ``(producer, run_ts)`` with a manifest, released at the earliest manifest time."""
    return (entries.where(F.col("kind") == "manifest")
            .groupBy("producer", "run_ts").agg(F.min("modified_at").alias("released_at")))


def dataset_complete_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data objects of runs whose completion manifest has landed; other runs are withheld."""
    entries = listing(spark, tables_dir)
    data = current_entries(entries).where(F.col("kind") == "data")
    released = data.join(complete_runs(entries), ["producer", "run_ts"])
    return released.select("producer", "run_ts", "object_key", "batch_index", "size_bytes", "released_at")


def ready_when_all_updated(spark: SparkSession, tables_dir: str,
                           required: Sequence[str] = DEFAULT_REQUIRED) -> DataFrame:
    """Hours in which every required producer landed data, with the span of those runs."""
    data = listing(spark, tables_dir).where(F.col("kind") == "data")
    return iv.ready_intervals(data, truncate("run_ts", 3600), "producer", list(required),
                              "run_ts", "run_ts", "modified_at")


def ready_consumers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which every dataset a consumer waits for was updated, for each consumer.

    The run time of an update decides its hour, not the time it arrived.  Names
    are compared exactly; repeated and missing names in a consumer's list do
    not count, and a consumer that waits for nothing is never ready.  Updates
    are reduced to one row per dataset and hour before they meet the consumers.
    """
    waits = (read_table(spark, tables_dir, "dataset_waits")
             .withColumn("required", F.array_distinct(F.filter("datasets", lambda name: name.isNotNull())))
             .select("consumer_id", "consumer", F.size("required").alias("datasets"), F.explode("required").alias("dataset")))
    updated = (read_table(spark, tables_dir, "dataset_updates").groupBy("dataset", truncate("run_ts", 3600).alias("hour"))
               .agg(F.min("run_ts").alias("first_run"), F.max("run_ts").alias("last_run"), F.max("updated_at").alias("last_update")))
    return (waits.join(updated, "dataset").groupBy("consumer_id", "consumer", "hour", "datasets")
            .agg(F.count("*").alias("found"), F.min("first_run").alias("first_run"), F.max("last_run").alias("last_run"),
                 F.max("last_update").alias("last_update"))
            .where("found = datasets")
            .select("consumer_id", "consumer", "hour", "datasets", "first_run", "last_run", "last_update"))


def superseded_objects(spark: SparkSession, tables_dir: str, keep: int = 1) -> DataFrame:
    """Stored objects that can be removed, because newer complete runs have replaced them.

    Each producer keeps its ``keep`` newest complete runs and every run since
    the oldest of them; with fewer complete runs it keeps all.  A run is
    complete once it has a manifest, or always where its producer writes none.
    An object that any kept run wrote stays, whoever wrote it first.
    """
    entries = listing(spark, tables_dir)
    runs = entries.groupBy("producer", "run_ts").agg(F.bool_or(F.col("kind") == "manifest").alias("has_manifest"))
    newest = Window.partitionBy("producer").orderBy(F.desc("has_manifest"), F.desc("run_ts"))
    # Runs with and without a manifest among the first ones: too few are complete.
    enough = (F.count("*") == keep) & (F.bool_and("has_manifest") == F.bool_or("has_manifest"))
    oldest = (runs.withColumn("age", F.row_number().over(newest)).where(F.col("age") <= keep)
              .groupBy("producer").agg(F.when(enough, F.min("run_ts")).alias("oldest_kept")))
    in_use = F.coalesce(F.col("run_ts") >= F.col("oldest_kept"), F.lit(True))
    latest = F.max(F.struct("modified_at", "object_id", "size_bytes", "run_ts"))
    return (entries.join(oldest, "producer").groupBy("bucket", "object_key")
            .agg(F.bool_or(in_use).alias("in_use"), latest.alias("latest")).where("not in_use")
            .select("bucket", "object_key", "latest.size_bytes", "latest.run_ts"))


def latest_run_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing entry of each producer's newest run."""
    return rel.latest_per_group(listing(spark, tables_dir), "producer", "run_ts")


def run_objects_gathered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer run, the keys of its data objects in page order (duplicates kept)."""
    data = listing(spark, tables_dir).where(F.col("kind") == "data")
    gathered = rel.gather_ordered(data, ["producer", "run_ts"], ["batch_index", "modified_at", "object_id"],
                                  "object_key", "keys")
    return gathered.withColumn("n", F.size("keys"))


def run_pages_pick(spark: SparkSession, tables_dir: str, positions: Sequence[int] = (1, 4)) -> DataFrame:
    """A run's data entries at the given 0-based positions in page order."""
    data = listing(spark, tables_dir).where(F.col("kind") == "data")
    order = [F.col("batch_index").asc_nulls_last(), F.col("object_id").asc_nulls_last()]
    picked = rel.pick_positions(data, ["producer", "run_ts"], order, positions)
    return picked.select("producer", "run_ts", "position", "object_key", "row_count")


def run_landing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer run: what landed, holes in its page numbers, empty objects and
    whether its manifest arrived -- the checks to run before trusting a run."""
    entries = listing(spark, tables_dir)
    is_data = F.col("kind") == "data"
    audit = entries.groupBy("producer", "run_ts").agg(
        F.count_distinct(F.when(is_data, F.col("object_key"))).alias("data_objects"),
        F.count_distinct(F.when(is_data, F.col("batch_index"))).alias("pages"),
        F.max(F.when(is_data, F.col("batch_index"))).alias("highest_page"),
        F.count(F.when(is_data & (F.col("size_bytes") == 0), F.lit(1))).alias("empty_objects"),
        (F.count(F.when(is_data, F.lit(1))) - F.count_distinct(F.when(is_data, F.col("object_key"))))
        .alias("relisted_objects"),
        F.max(F.when(~is_data, F.lit(True)).otherwise(F.lit(False))).alias("has_manifest"),
        F.sum(F.when(is_data, F.col("row_count"))).alias("rows_reported"))
    return audit.withColumn(
        "missing_pages", F.coalesce(F.col("highest_page") + 1 - F.col("pages"), F.lit(0)).cast("bigint"))


# --- expected results as DuckDB SQL (tables registered as views under their names) ---

RUN_AUDIT_SQL = """
SELECT producer, run_ts,
       count(DISTINCT object_key) FILTER (WHERE kind = 'data') AS data_objects,
       count(DISTINCT batch_index) FILTER (WHERE kind = 'data') AS pages,
       max(batch_index) FILTER (WHERE kind = 'data') AS highest_page,
       count(*) FILTER (WHERE kind = 'data' AND size_bytes = 0) AS empty_objects,
       count(*) FILTER (WHERE kind = 'data') - count(DISTINCT object_key) FILTER (WHERE kind = 'data')
         AS relisted_objects,
       bool_or(kind <> 'data') AS has_manifest,
       sum(row_count) FILTER (WHERE kind = 'data') AS rows_reported,
       coalesce(max(batch_index) FILTER (WHERE kind = 'data') + 1
                - count(DISTINCT batch_index) FILTER (WHERE kind = 'data'), 0)::BIGINT AS missing_pages
FROM landed_objects GROUP BY producer, run_ts
"""

_CURRENT = """
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket, object_key ORDER BY modified_at DESC, object_id DESC) AS pick
    FROM landed_objects) WHERE pick = 1
"""

BUCKET_LISTING_SQL = f"""
SELECT bucket || '/' || object_key AS path, size_bytes AS length, modified_at AS modificationTime
FROM ({_CURRENT}) WHERE bucket = 'datasets' AND size_bytes > 0
"""

COMPLETE_RUNS_SQL = f"""
WITH m AS (SELECT producer, run_ts, min(modified_at) AS released_at FROM landed_objects
           WHERE kind = 'manifest' GROUP BY producer, run_ts)
SELECT c.producer, c.run_ts, c.object_key, c.batch_index, c.size_bytes, m.released_at
FROM ({_CURRENT}) c JOIN m USING (producer, run_ts) WHERE c.kind = 'data'
"""

READY_HOURS_SQL = """
SELECT date_trunc('hour', run_ts) AS hour, count(DISTINCT producer)::BIGINT AS producers,
       min(run_ts) AS first_run, max(run_ts) AS last_run, max(modified_at) AS last_update
FROM landed_objects
WHERE kind = 'data' AND producer IN ('counts_per_year_14', 'paged_ingest_25')
GROUP BY 1 HAVING count(DISTINCT producer) = 2
"""

READY_CONSUMERS_SQL = """
WITH names AS (
  SELECT DISTINCT consumer_id, consumer, dataset
  FROM (SELECT consumer_id, consumer, unnest(datasets) AS dataset FROM dataset_waits) WHERE dataset IS NOT NULL),
required AS (SELECT *, count(*) OVER (PARTITION BY consumer_id) AS n FROM names)
SELECT r.consumer_id, r.consumer, date_trunc('hour', u.run_ts) AS hour, count(DISTINCT r.dataset)::INT AS datasets,
       min(u.run_ts) AS first_run, max(u.run_ts) AS last_run, max(u.updated_at) AS last_update
FROM required r JOIN dataset_updates u USING (dataset)
GROUP BY r.consumer_id, r.consumer, r.n, date_trunc('hour', u.run_ts)
HAVING count(DISTINCT r.dataset) = r.n
"""

SUPERSEDED_SQL = """
WITH runs AS (
  SELECT producer, run_ts, bool_or(kind = 'manifest') AS finished FROM landed_objects GROUP BY ALL),
newest AS (
  SELECT producer, max(run_ts) AS oldest_kept FROM runs
  WHERE finished OR producer NOT IN (SELECT producer FROM runs WHERE finished) GROUP BY producer),
entries AS (
  SELECT l.*, row_number() OVER (PARTITION BY bucket, object_key ORDER BY modified_at DESC, object_id DESC) AS pick,
         bool_or(run_ts >= oldest_kept) OVER (PARTITION BY bucket, object_key) AS in_use
  FROM landed_objects l JOIN newest USING (producer))
SELECT bucket, object_key, size_bytes, run_ts FROM entries WHERE pick = 1 AND NOT in_use
"""

LATEST_RUN_SQL = """
SELECT * FROM landed_objects l
WHERE run_ts = (SELECT max(run_ts) FROM landed_objects m WHERE m.producer = l.producer)
"""

RUN_OBJECTS_SQL = """
SELECT producer, run_ts, list(object_key ORDER BY batch_index NULLS LAST, modified_at NULLS LAST, object_id NULLS LAST) AS keys,
       count(*)::INT AS n
FROM landed_objects WHERE kind = 'data' GROUP BY producer, run_ts
"""

RUN_PAGES_PICK_SQL = """
SELECT producer, run_ts, position::INT AS position, object_key, row_count FROM (
  SELECT *, row_number() OVER (PARTITION BY producer, run_ts
                           ORDER BY batch_index NULLS LAST, object_id NULLS LAST) - 1 AS position
  FROM landed_objects WHERE kind = 'data') WHERE position IN (1, 4)
"""
