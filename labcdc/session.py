"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC wall clock, adaptive execution with skew
# handling, strict SQL semantics, and repeated JSON keys taken as valid.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams remember every file version they took; on disk this does not fill the executors' memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def use_job_settings(spark: SparkSession) -> None:
    """Give the session the settings that results depend on.

    The SQL clock runs in UTC, since ingest times are computed from it, and of
    a key repeated in a JSON object the last value counts.
    """
    for key in ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys"):
        if spark.conf.get(key) != JOB_CONF[key]:
            spark.conf.set(key, JOB_CONF[key])


def local_session(app: str = "labcdc", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, object logs and other intermediate tables of the
    jobs live below it, so they survive the loss of any executor.  The setting
    is read from the session and must be set by the deployment.  Only a
    local-mode session (one machine, as in development and tests) without the
    setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for their state")
        import tempfile
        d = tempfile.mkdtemp(prefix="labcdc-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read from there.

    Later jobs neither compute them again nor depend on executors staying alive.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query built and run inside as soon as it has ended.

    Otherwise they stay on the executors' disks until the driver happens to collect garbage.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
