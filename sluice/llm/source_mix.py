"""Mix text sources to target weights by Sainte-Lague apportionment of equal blocks of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sluice.llm.words import find_words, text_slices
from sluice.session import fresh_folder, table_path

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 32
SHARD_WORDS = 1 << 16
MAX_REPEATS = 2
# One number per source is planned on the driver; a corpus with more sources
# than this is refused and should name coarser ones.
MAX_SOURCES = 1_000_000


@dataclass(frozen=True)
class Mixture:
    """``budget`` is the share of all words to take; ``cycle`` weighs sources in code point order, repeating."""

    budget: float = 1.5
    cycle: tuple[float, ...] = (3.0, 1.0, 2.0)
    seed: int = 17


def share_words(sizes: np.ndarray, weights: np.ndarray, budget: float, repeats: int = MAX_REPEATS) -> np.ndarray:
    """Words each source should give: ``budget`` by weight, none above ``repeats`` times its size.

    What a source cannot give is shared out again by weight among the others.
    """
    caps, targets = repeats * sizes.astype(float), np.zeros(len(sizes))
    budget, free = min(budget, float(caps.sum())), weights > 0
    full = np.zeros(len(sizes), bool)
    while (free & ~full).any():
        rest = free & ~full
        targets[full] = caps[full]
        targets[rest] = max(0.0, budget - caps[full].sum()) * weights[rest] / weights[rest].sum()
        over = rest & (targets > caps)
        if not over.any():
            break
        full |= over
    targets[full] = caps[full]
    return targets


def apportion(claims: np.ndarray, seats: int) -> np.ndarray:
    """Hand out ``seats`` one by one, each to the highest quotient ``claim / (2 * held + 1)``; ties go to the first.

    All seats above some quotient are found by halving the range it can lie in;
    the few left at that quotient are then handed out singly.
    """
    claims = claims.astype(float)
    if seats <= 0 or not claims.sum():
        return np.zeros(len(claims), np.int64)
    held = lambda quotient: np.floor((claims / quotient + 1) / 2).astype(np.int64)
    low, high = claims.sum() / (2 * seats + 2 * len(claims) + 2), claims.max() * 2
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (low, middle) if held(middle).sum() <= seats else (middle, high)
    given = held(high)
    while given.sum() < seats:
        given[np.argmax(claims / (2 * given + 1))] += 1
    return given


def plan_sources(sources: DataFrame, mixture: Mixture) -> list[tuple]:
    """Rows ``(source, size, shards, target, blocks)`` of the mix, from one row per source.

    ``sources`` has ``source``, ``size`` (words) and ``documents``.
    """
    rows = sources.orderBy(F.col("source").asc_nulls_last()).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources to mix")
    sizes = np.array([r["size"] for r in rows], np.int64)
    weights = np.resize(np.array(mixture.cycle, float), len(rows))
    targets = share_words(sizes, weights, mixture.budget * float(sizes.sum()))
    blocks = apportion(targets, round(targets.sum() / BLOCK_WORDS))
    return [(r["source"], int(n), int(-(-(n + r["documents"]) // SHARD_WORDS)), float(t), int(b))
            for r, n, t, b in zip(rows, sizes, targets, blocks)]


def mix_sources(spark: SparkSession, docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Say how many words of each document a mix of the sources takes, and which.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  Returns one row per row of ``docs``: ``doc_id``, ``size`` (its
    words), ``source_size``, ``target`` (words wanted of its source), ``taken``,
    ``copies`` (how often the whole document is taken), and ``part_start`` and
    ``part_words`` (the run of words, wrapping at the end of the document, that
    is taken once more; 0 words if none).

    A NULL source is a source of its own, ordered last.  A NULL, empty or blank
    text has size 0 and gives nothing.  Rows repeated under one ``doc_id``
    count as separate documents.  An empty table gives an empty result.

    The documents of a source are laid out in shards, in an order drawn from
    the seed, and each shard is cut into equal blocks of about 32 words.  The source's
    blocks are shared over its shards in proportion to their blocks, none lost
    or added by rounding.  A shard's
    quota takes all of its blocks as often as it can; the rest is one run of
    blocks from a seeded start, so that few documents are cut.
    """
    folder = fresh_folder(spark, "source-mix")
    (docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
     .write.parquet(f"{folder}/sizes"))
    sizes = spark.read.parquet(f"{folder}/sizes")
    planned = plan_sources(sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents")), mixture)
    plan = spark.createDataFrame([(number, *row) for number, row in enumerate(planned)],
                                 f"number int, planned {dict(sizes.dtypes)['source']}, source_size long, shards long, target double, blocks long")
    placed = (sizes.join(F.broadcast(plan), sizes.source.eqNullSafe(F.col("planned")))
              .withColumn("draw", F.xxhash64(F.lit(mixture.seed), "doc_id"))
              .withColumn("shard", F.pmod(F.xxhash64("draw"), "shards")))
    return _take_blocks(placed.join(_share_blocks(placed), ["number", "shard"]), mixture.seed)


def _share_blocks(placed: DataFrame) -> DataFrame:
    """One row per shard: its words, its ``slots`` (how many blocks it is cut into) and its ``quota`` of the source's blocks.

    Running totals over the shards are rounded, not each share: the quotas so add
    up to the source's blocks, and none is more than its shard can give.
    """
    # Decimals, as the product of two counts of blocks can pass 64 bits.
    rounded = lambda slots: f"(cast(2 * given as decimal(19, 0)) * cast({slots} as decimal(18, 0)) + all_slots) div (2 * greatest(all_slots, 1))"
    return (placed.groupBy("number", "shard").agg(F.sum("size").alias("shard_size"), F.first("blocks").alias("blocks"))
            .withColumn("slots", F.expr(f"if(shard_size = 0, 0L, greatest(1L, cast(floor(shard_size / {BLOCK_WORDS} + 0.5) as long)))"))
            .withColumn("all_slots", F.expr("sum(slots) over (partition by number)"))
            .withColumn("reached", F.expr("sum(slots) over (partition by number order by shard rows unbounded preceding)"))
            .withColumn("given", F.expr(f"least(blocks, {MAX_REPEATS} * all_slots)"))
            .withColumn("quota", F.expr(f"{rounded('reached')} - {rounded('reached - slots')}"))
            .select("number", "shard", "shard_size", "slots", "quota"))


def _take_blocks(placed: DataFrame, seed: int) -> DataFrame:
    """Apply each shard's quota of blocks to its documents."""
    shard = "partition by number, shard"
    count = lambda expression: F.expr(f"cast({expression} as long)")
    laid = (placed
            .withColumn("start", F.expr(f"sum(size) over ({shard} order by draw, doc_id, size rows unbounded preceding) - size"))
            .withColumn("copies", count("if(slots = 0, 0, quota div greatest(slots, 1))"))
            .withColumn("extra", F.expr("quota - copies * slots"))
            .withColumn("first", F.expr(f"pmod(xxhash64({seed}, source, shard), greatest(slots, 1))")))
    # The run of extra blocks may pass the end of the shard and go on at its start.
    edge = lambda block: F.expr(f"(({block}) * shard_size) div greatest(slots, 1)")
    begin, end, wrapped = edge("first"), edge("least(first + extra, slots)"), edge("greatest(0, first + extra - slots)")
    finish = F.col("start") + F.col("size")
    inside = lambda low, high: F.greatest(F.lit(0), F.least(high, finish) - F.greatest(low, F.col("start")))
    return (laid
            .withColumn("late", inside(begin, end))
            .withColumn("early", inside(F.lit(0), wrapped))
            .withColumn("part_start", F.when(F.col("late") > 0, F.greatest(begin, F.col("start")) - F.col("start")).otherwise(0))
            .withColumn("part_words", F.col("late") + F.col("early"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size") + F.col("part_words")).alias("taken"),
                    "copies", "part_start", "part_words"))


def _cut_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by the run of its words that is taken once more."""
    for batch in batches:
        texts = []
        column = batch.column("text")
        for part in text_slices(column):
            words = find_words(part)
            wanted = [batch.column(name).to_numpy()[part.first:part.first + len(part)] for name in ("part_start", "part_words")]
            for row, (skip, take) in enumerate(zip(*wanted)):
                first, last = words.bounds[row:row + 2]
                runs = [(first + skip, min(first + skip + take, last)), (first, first + max(0, skip + take - (last - first)))]
                texts.append("\n".join(part.data[words.starts[a]:words.ends[b - 1]].tobytes().decode() for a, b in runs if b > a))
        columns = {f.name: batch.column(f.name) for f in batch.schema if f.name not in ("part_start", "part_words")}
        columns["text"] = pa.array(texts, pa.string())
        yield pa.record_batch(columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: one row for each time one is taken.

    A document that the mix cuts comes with the words it takes as its text, and
    ``n_chars``, where there is one, counted anew.  Documents of which nothing
    is taken, empty ones included, are gone.
    """
    repeated = Window.partitionBy("doc_id").orderBy("_size")
    numbered = (docs.withColumn("_size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
                .withColumn("_nth", F.row_number().over(repeated)))
    mix = (mix_sources(spark, docs, mixture).withColumnRenamed("size", "_size")
           .withColumn("_nth", F.row_number().over(repeated)).where("taken > 0")
           .select(F.col("doc_id").alias("_id"), F.col("_nth").alias("_n"), "copies", "part_start", "part_words"))
    taken = numbered.join(mix, numbered.doc_id.eqNullSafe(F.col("_id")) & (F.col("_nth") == F.col("_n")))
    whole = taken.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)
    cut = taken.where("part_words > 0 and part_words < _size").select(*docs.columns, "part_start", "part_words")
    parts = cut.mapInArrow(_cut_parts, docs.schema)
    if "n_chars" in docs.columns:
        parts = parts.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return whole.unionByName(taken.where("part_words = _size").select(docs.columns)).unionByName(parts)


def document_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default mixture of all ``documents``."""
    return mix_sources(spark, spark.read.parquet(table_path(tables_dir, "documents")))
