"""Session helpers: where jobs write, and how a session for these jobs is configured.

Every table a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir``; the same folder holds ``DataFrame.checkpoint()`` data.
Only a local session (tests, a laptop) may get a private scratch folder when the
setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; build_session applies them, callers with their
# own session may apply them with configure().
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Coalesced partitions aim at min(64 MB, shuffle size / parallelism): large
    # shuffles keep 64 MB partitions, while small ones still use every core. The
    # window stages are CPU-bound, so a small shuffle must not become one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}

# Where plans are sized to a table, a task takes about this many of its rows.
ROWS_PER_TASK = 500_000
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SCAN_PARTITIONS = "spark.sql.files.minPartitionNum"
MERGED_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tickwell") -> SparkSession:
    """A session for running the jobs from the command line or in tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


@contextmanager
def sized_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """What is written inside is read and shuffled in enough tasks for ``rows``, so that no task's share grows with the table.

    There are never fewer tasks than the session asks for, and its settings hold again afterwards.
    """
    tasks = rows // ROWS_PER_TASK + 1
    before = {key: spark.conf.get(key, None) for key in (SHUFFLE_PARTITIONS, SCAN_PARTITIONS, MERGED_PARTITION_SIZE)}
    spark.conf.set(SHUFFLE_PARTITIONS, max(int(spark.conf.get(SHUFFLE_PARTITIONS)), tasks))
    spark.conf.set(SCAN_PARTITIONS, max(int(before[SCAN_PARTITIONS] or spark.sparkContext.defaultParallelism), tasks))
    spark.conf.set(MERGED_PARTITION_SIZE, "16m")  # adaptive execution would put the small partitions together again
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without the setting, a private scratch folder is created
    and registered as the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickwell-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tickwell/{label}/{uuid.uuid4().hex}"
