"""Sensor outcomes from polls read as a stream.

Each run's state holds its first poke time and its best success so far.  The
outcome is emitted when the watermark passes the point after which no poll
could change it -- the best success, or the deadline when there is none -- and
the run is then kept as a marker until its polls stop, so later pokes of a
finished run never emit it again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sluice.plans.sensors import OUTCOME_SCHEMA
from sluice.session import fresh_folder
from sluice.sources.tables import stream_table
from sluice.streaming.common import append_files

STATE_SCHEMA = ("first DOUBLE, s_ts DOUBLE, s_poke INT, s_poll BIGINT, s_json STRING, "
                "done BOOLEAN, last DOUBLE")


def _outcome(run_id: int, first: float, s_ts, s_json, timeout: float) -> dict:
    succeeded = s_ts is not None and s_ts <= first + timeout
    payload = {}
    if succeeded and s_json:
        try:
            payload = json.loads(s_json) or {}
        except ValueError:
            payload = {}
    code = payload.get("code") if isinstance(payload, dict) else None
    return {
        "run_id": run_id, "succeeded": succeeded,
        "code": int(code) if succeeded and isinstance(code, (int, float)) else None,
        "description": payload.get("description") if succeeded and isinstance(payload, dict) else None,
        "success_at": pd.Timestamp(round(s_ts * 1_000_000), unit="us", tz="UTC") if succeeded else None,
        "waited_s": (s_ts - first) if succeeded else None,
    }


def sensor_state_fn(timeout: float, retention_s: float):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        run_id = int(key[0])
        if state.hasTimedOut:
            first, s_ts, s_poke, s_poll, s_json, done, last = state.get
            if done:
                state.remove()
                return
            yield pd.DataFrame([_outcome(run_id, first, s_ts, s_json, timeout)])
            state.update((first, s_ts, s_poke, s_poll, s_json, True, last))
            state.setTimeoutTimestamp(int((last + retention_s) * 1000) + 1
                                      if (last + retention_s) * 1000 > state.getCurrentWatermarkMs()
                                      else state.getCurrentWatermarkMs() + int(retention_s * 1000))
            return
        if state.exists:
            first, s_ts, s_poke, s_poll, s_json, done, last = state.get
        else:
            first, s_ts, s_poke, s_poll, s_json, done, last = None, None, None, None, None, False, None
        # Fold the run's polls chunk by chunk: the state stays a few values
        # however many polls one run receives in a micro-batch.
        for frame in batches:
            if frame.empty:
                continue
            chunk_first, chunk_last = float(frame["timestamp"].min()), float(frame["timestamp"].max())
            last = chunk_last if last is None else max(last, chunk_last)
            if done:
                continue
            first = chunk_first if first is None else min(first, chunk_first)
            ok = frame[(frame["status_code"] >= 200) & (frame["status_code"] <= 208)]
            if len(ok):
                cand = ok.sort_values(["timestamp", "poke", "poll_id"]).iloc[0]
                cand_key = (float(cand["timestamp"]), int(cand["poke"]), int(cand["poll_id"]))
                if s_ts is None or cand_key < (s_ts, s_poke, s_poll):
                    s_ts, s_poke, s_poll = cand_key
                    s_json = None if pd.isna(cand["json_response"]) else str(cand["json_response"])
        if done:
            state.update((first, s_ts, s_poke, s_poll, s_json, True, last))
            state.setTimeoutTimestamp(max(int((last + retention_s) * 1000), state.getCurrentWatermarkMs() + 1))
            return
        state.update((first, s_ts, s_poke, s_poll, s_json, False, last))
        settle = first + timeout if s_ts is None else min(s_ts, first + timeout)
        state.setTimeoutTimestamp(max(int(settle * 1000) + 1, state.getCurrentWatermarkMs() + 1))

    return update


def sensor_outcome_stream(polls: DataFrame, timeout: float = 600.0, lateness: str = "20 minutes",
                          retention_s: float = 86_400.0) -> DataFrame:
    """Final run outcomes from a stream of polls, each emitted once.

    A finished run is remembered for ``retention_s`` seconds of event time after
    its last poll; that must exceed the longest pause in a run's polls, since a
    run that resumes later would count as a new one.
    """
    events = polls.withColumn("event_time", F.timestamp_micros(F.round(F.col("timestamp") * 1_000_000).cast("bigint")))
    return (events.withWatermark("event_time", lateness)
            .groupBy("run_id")
            .applyInPandasWithState(sensor_state_fn(timeout, retention_s), OUTCOME_SCHEMA, STATE_SCHEMA,
                                    "append", GroupStateTimeout.EventTimeTimeout))


def status_sensor_stream(spark: SparkSession, tables_dir: str, timeout: float = 600.0,
                         output: str | None = None, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each sensor run's first success or timeout, from polls read as a stream."""
    base = fresh_folder(spark, "sensor_outcomes")
    output = output or f"{base}/out"
    checkpoint = checkpoint or f"{base}/_checkpoint"
    append_files(sensor_outcome_stream(stream_table(spark, tables_dir, "status_polls", max_files_per_trigger), timeout), output, checkpoint)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(output)
