"""Session construction and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Skip per-call Python stack capture for error context: every Column
    # function otherwise makes several extra round trips to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app: str = "covera",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    AQE re-plans joins and coalesces or splits skewed shuffle partitions at
    run time; the session time zone is pinned to UTC so that timestamps and
    dates agree across machines.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            # In local mode the driver JVM is also the executor.
            builder = builder.config("spark.driver.memory", "16g")
    for key, value in _DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session that
    has none gets a fresh private folder; on a cluster an unset directory is
    an error, because a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="covera-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def table_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Stable location of a job's output table under the shared root.

    With ``source`` (the input folder) each source gets its own table, so an
    upsert target only ever receives rows of its own extracts.
    """
    if source is None:
        return f"{shared_root(spark)}/tables/{name}"
    import hashlib
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
    return f"{shared_root(spark)}/tables/{name}-{tag}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, never used location under the shared root (one per run)."""
    return f"{shared_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"
