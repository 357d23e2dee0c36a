"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def local_session(cores: int = 8, app_name: str = "courtcast", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session tuned for small data; on a cluster, use the cluster's own session."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.scheduler.mode", "FAIR")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints and intermediate tables go here, because every executor can
    read it back after a loss. A missing setting is an error rather than a
    silent fallback to a machine-local folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # Local mode runs on one machine, so a fresh local folder is shared by definition.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="courtcast-", dir="/tmp"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for a table this run writes."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the shared folder and cut its lineage (a reliable checkpoint)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_concurrently(*tasks):
    """Run independent driver-side steps (each submitting its own Spark jobs)
    from separate threads and return their results in order.

    Spark schedules jobs from different threads side by side, so small,
    independent fits share the cluster instead of queueing behind each other.
    """
    session = SparkSession.getActiveSession()
    wrap = inheritable_thread_target(session) if session is not None else inheritable_thread_target
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(wrap(task)) for task in tasks]
        return [f.result() for f in futures]
