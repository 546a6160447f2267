"""A consumer triggered by objects landing in a dataset bucket.

New listing entries are read as a stream.  Whatever is pending when the
consumer runs is folded into one micro-batch, and each batch's result is
written to a folder named by its batch id, so a batch replayed after a failure
overwrites its own output instead of adding to it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluice.session import fresh_folder
from sluice.sources.tables import stream_table
from sluice.streaming.common import run_to_end

HANDLED_SCHEMA = "object_id BIGINT, bucket STRING, object_key STRING, modified_at TIMESTAMP"


def consume_updates(entries: DataFrame, bucket: str, prefix: str) -> DataFrame:
    picked = entries.where(F.col("bucket") == bucket)
    if prefix:
        picked = picked.where(F.col("object_key").startswith(prefix))
    return picked.select("object_id", "bucket", "object_key", "modified_at")


def dataset_triggered_consumer(spark: SparkSession, tables_dir: str, bucket: str = "datasets", prefix: str = "",
                               output: str | None = None, checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Handle every new entry of the bucket once; a restart resumes from the checkpoint."""
    base = fresh_folder(spark, "dataset_consumer")
    output = output or f"{base}/handled"
    checkpoint = checkpoint or f"{base}/_checkpoint"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")

    updates = consume_updates(stream_table(spark, tables_dir, "landed_objects", max_files_per_trigger), bucket, prefix)
    run_to_end(updates.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle))
    from sluice.sinks import fs

    if not fs.exists(spark, output):
        return spark.createDataFrame([], HANDLED_SCHEMA)
    return spark.read.schema(HANDLED_SCHEMA).parquet(output).select("object_id", "bucket", "object_key", "modified_at")


RELEASE_SCHEMA = ("producer STRING, run_ts TIMESTAMP, object_key STRING, batch_index INT, size_bytes BIGINT, "
                  "released_at TIMESTAMP")
RELEASE_STATE = "released BOOLEAN, released_at DOUBLE, pending STRING"


def _release_fn(grace_s: float, retention_s: float):
    """State per run: pending data entries (latest per key) and the earliest
    manifest time.  A manifest arms a timer at its time plus ``grace_s``; when
    the watermark passes it, no page of the run can still arrive late and the
    run is released.  A released run keeps only a marker for ``retention_s``.
    """

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        released, released_at, pending = state.get if state.exists else (False, None, "{}")
        if state.hasTimedOut:
            if released:
                state.remove()
                return
            entries = json.loads(pending)
            yield pd.DataFrame({
                "producer": [key[0]] * len(entries),
                "run_ts": [pd.Timestamp(key[1])] * len(entries),
                "object_key": list(entries),
                "batch_index": pd.array([e["batch_index"] for e in entries.values()], dtype="Int32"),
                "size_bytes": pd.array([e["size_bytes"] for e in entries.values()], dtype="Int64"),
                "released_at": [pd.Timestamp(released_at, unit="s", tz="UTC")] * len(entries)})
            state.update((True, released_at, "{}"))
            state.setTimeoutTimestamp(state.getCurrentWatermarkMs() + int(retention_s * 1000))
            return
        if released:
            return
        entries = json.loads(pending)
        # Chunk by chunk; the state holds one entry per object key of the run.
        for frame in batches:
            for row in frame[frame["kind"] == "data"].itertuples(index=False):
                mark = (row.modified_at.timestamp(), int(row.object_id))
                known = entries.get(row.object_key)
                if known is None or tuple(known["mark"]) < mark:
                    entries[row.object_key] = {
                        "mark": list(mark),
                        "batch_index": None if pd.isna(row.batch_index) else int(row.batch_index),
                        "size_bytes": int(row.size_bytes)}
            manifests = frame[frame["kind"] == "manifest"]
            if len(manifests):
                first = min(t.timestamp() for t in manifests["modified_at"])
                released_at = first if released_at is None else min(released_at, first)
        state.update((False, released_at, json.dumps(entries)))
        if released_at is not None:
            state.setTimeoutTimestamp(max(int((released_at + grace_s) * 1000), state.getCurrentWatermarkMs() + 1))

    return update


def release_complete_runs(entries: DataFrame, lateness: str = "1 day", grace_s: float = 3600.0,
                          retention_s: float = 7 * 86400) -> DataFrame:
    """Stream form of run release: a run's data objects are emitted once,
    after its manifest has landed and the watermark shows that no page of the
    run can still arrive -- never on a partial set of pages.

    Data entries wait in the run's state, bounded by the run's pages; a
    released run keeps only a marker, dropped ``retention_s`` later.
    """
    return (entries.withWatermark("modified_at", lateness)
            .groupBy("producer", "run_ts")
            .applyInPandasWithState(_release_fn(grace_s, retention_s), RELEASE_SCHEMA, RELEASE_STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def complete_runs_stream(spark: SparkSession, tables_dir: str, output: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Release each producer run's data objects once its manifest has landed, from the listing read as a stream."""
    base = fresh_folder(spark, "released_runs")
    output = output or f"{base}/out"
    checkpoint = checkpoint or f"{base}/_checkpoint"
    from sluice.streaming.common import append_files

    append_files(release_complete_runs(stream_table(spark, tables_dir, "landed_objects", max_files_per_trigger)),
                 output, checkpoint)
    return spark.read.schema(RELEASE_SCHEMA).parquet(output)


CONSUMER_SQL = """
SELECT object_id, bucket, object_key, modified_at FROM landed_objects WHERE bucket = 'datasets'
"""
