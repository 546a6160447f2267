"""Snapshot tables: one folder of rows per run, keyed by the compact run id.

``snapshot_replace`` overwrites exactly the run's own folder, so a rerun is
idempotent, an empty result still clears the run, and other runs stay as they
were.  ``snapshot_append`` adds rows to the run's folder the way an
``INSERT ... SELECT`` does, so a rerun duplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_COLUMN = "run_id"


def run_folder(target: str, run_id: str) -> str:
    return f"{target}/{RUN_COLUMN}={run_id}"


def snapshot_replace(df: DataFrame, target: str, run_id: str) -> None:
    """Delete the run's earlier rows and write the new ones."""
    df.write.mode("overwrite").parquet(run_folder(target, run_id))


def snapshot_replace_many(df: DataFrame, target: str, run_column: str = RUN_COLUMN) -> None:
    """Replace several runs in one write: only the runs present in ``df`` change."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("compression", "zstd")
       .partitionBy(run_column)
       .parquet(target))


def snapshot_append(df: DataFrame, target: str, run_id: str) -> None:
    """Add the run's rows without removing anything."""
    df.write.mode("append").parquet(run_folder(target, run_id))


def read_snapshot(spark: SparkSession, target: str, schema: str, run_id: str | None = None) -> DataFrame:
    """Read a snapshot table; with ``run_id`` only that run's folder is scanned."""
    df = spark.read.schema(f"{schema}, {RUN_COLUMN} STRING").parquet(target)
    if run_id is not None:
        df = df.where(F.col(RUN_COLUMN) == F.lit(run_id))
    return df
