"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sluice.session import fresh_folder
from sluice.sinks import fs
from sluice.sinks.versioned import VersionedTable

# Versions of an upserted table that a run leaves for readers that still use them.
VERSIONS_KEPT = 3


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """The id of the stream that a checkpoint folder belongs to, made when there is none."""
    path = f"{checkpoint}/stream_id"
    if not fs.exists(spark, path):
        fs.write_text(spark, path, uuid.uuid4().hex)
    return fs.read_text(spark, path)


def versioned_upsert(spark: SparkSession, table: VersionedTable, stream_id: str, keys: list[str],
                     rows_of: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` body: replace the rows of ``table`` that a micro-batch changed.

    ``rows_of`` turns the micro-batch into rows of the table.  Each micro-batch
    becomes one version, which carries the stream's id and the batch number.  A
    replay of a committed micro-batch is read to its end, so that its state is
    saved again, but changes nothing.  A new checkpoint is a new stream, so its
    batches are never taken for replays.  Older versions that this run wrote
    are removed; those of earlier runs stay.
    """
    written: list[str] = []

    def upsert(changed: DataFrame, batch_id: int) -> None:
        source = f"{stream_id}/{batch_id}"
        if table.holds(spark, source):
            changed.write.format("noop").mode("overwrite").save()
            return
        # The changed rows are used twice; written once, the streaming side runs once.
        staged = fresh_folder(spark, "changed-rows")
        try:
            rows_of(changed).write.parquet(staged)
            rows = spark.read.schema(table.schema).parquet(staged)
            kept = table.read(spark).join(rows.select(*keys), keys, "left_anti")
            written.append(table.replace(kept.unionByName(rows), source))
        finally:
            fs.remove_own(spark, staged)
        while len(written) > VERSIONS_KEPT:
            fs.remove_own(spark, f"{table.root}/{written.pop(0)}")

    return upsert


def run_to_end(writer, timeout_s: float | None = None) -> StreamingQuery:
    """Start a stream that processes everything available now, then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def append_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet") -> StreamingQuery:
    """Append-only file sink; its commit log makes each micro-batch land once."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    return run_to_end(writer)
