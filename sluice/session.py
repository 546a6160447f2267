"""Session construction and the shared working folder jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, ANSI semantics kept on,
# adaptive execution for runtime re-planning, skew splitting and coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sluice",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not _is_local(spark):
        ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> str:
    """Make ``sluice`` importable on executors (pandas functions refer to it).

    The package is zipped in memory, written once under the shared folder
    (named by its content hash) and added with ``addPyFile``.
    """
    import hashlib
    import io
    import zipfile

    from sluice.sinks import fs

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in sorted(os.walk(package_dir)):
            for name in sorted(names):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    data = buffer.getvalue()
    path = f"{shared_root(spark)}/sluice/pkg-{hashlib.sha256(data).hexdigest()[:16]}.zip"
    if not fs.exists(spark, path):
        fs.write_bytes(spark, path, data)
    spark.sparkContext.addPyFile(path)
    return path


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put checkpoints, staged parts and their own tables below it, so every
    executor sees the same files.  When the setting is missing on a local
    session (as in tests) a fresh folder is taken and registered; on a cluster
    a missing setting is an error, because a machine-local folder would be
    invisible to the other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        # The setting is static, so a local session without it gets a fresh
        # folder registered as its checkpoint directory instead.
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared root, named for its purpose."""
    return f"{shared_root(spark)}/sluice/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one input table stored as ``{tables_dir}/{name}.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")
