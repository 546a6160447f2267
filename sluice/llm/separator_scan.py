"""Count the tokens of documents in flat token files that have no index, by their end-of-document ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sluice.llm.token_store import open_filesystem
from sluice.session import fresh_folder

BLOCK_BYTES = 8 << 20
SCAN_SCHEMA = "file string, block int, nth int, close long, previous long"


def _blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """One row per block of each file; ``files`` has ``file`` (a path) and ``bytes``."""
    blocks = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("bytes") / block_bytes) - 1).cast("int"))
    return files.where("bytes > 0").select("file", "bytes", F.explode(blocks).alias("block"))


def _search(dtype: str, end_id: int, block_bytes: int):
    width = np.dtype(dtype).itemsize

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                filesystem, path = open_filesystem(row["file"])
                with filesystem.open_input_file(path) as source:
                    source.seek(row["block"] * block_bytes)
                    ids = np.frombuffer(source.read(block_bytes), dtype)
                first = row["block"] * block_bytes // width
                closes = first + 1 + np.flatnonzero(ids == end_id)
                if row["bytes"] <= (row["block"] + 1) * block_bytes and (not len(closes) or closes[-1] < row["bytes"] // width):
                    closes = np.append(closes, row["bytes"] // width)
                previous = np.concatenate([[-1], closes[:-1]])[:len(closes)]
                yield pa.record_batch({
                    "file": pa.array([row["file"]] * len(closes), pa.string()), "block": pa.array(np.full(len(closes), row["block"], np.int32)),
                    "nth": pa.array(np.arange(len(closes), dtype=np.int32)), "close": pa.array(closes.astype(np.int64)),
                    "previous": pa.array(previous.astype(np.int64), mask=previous < 0)})
    return search


def count_document_tokens(spark: SparkSession, files: DataFrame, end_id: int, dtype: str = "<u2",
                          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where each document of some flat token files begins, and how many ids it has.

    ``files`` has ``file`` (a path) and ``bytes``; other columns are ignored.
    Returns ``file``, ``document`` (its number in the file, from 0), ``start``
    and ``n_tokens`` (with the end id).  Ids after the last end id form a
    document of their own; an empty file has none.  ``block_bytes`` must be a
    multiple of an id's size.

    Blocks are searched on their own.  A running sum and maximum over one row
    per block then give the number of documents before it and where the
    document that it begins in was started.
    """
    folder = fresh_folder(spark, "separator-scan")
    blocks = _blocks(files.select("file", "bytes"), block_bytes)
    # The number of tasks is given, so that adaptive execution doesn't merge these small rows into one.
    tasks = max(1, min(blocks.count(), 10_000))
    blocks.repartition(tasks).mapInArrow(_search(dtype, end_id, block_bytes), SCAN_SCHEMA).write.parquet(f"{folder}/closes")
    closes = spark.read.parquet(f"{folder}/closes")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (closes.groupBy("file", "block").agg(F.count("*").alias("n"), F.max("close").alias("last"))
               .select("file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents_before"),
                       F.coalesce(F.max("last").over(before), F.lit(0)).alias("open_since")))
    start = F.coalesce("previous", "open_since")
    return (closes.join(carried, ["file", "block"])
            .select("file", (F.col("documents_before") + F.col("nth")).alias("document"), start.alias("start"), (F.col("close") - start).alias("n_tokens")))
