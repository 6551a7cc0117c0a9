"""Session helpers: a tuned local session for tests and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "ledgerflow.output.dir"


def build_session(app_name: str = "ledgerflow", master: str = "local[8]",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution on and the UI off.

    On a cluster, pass the master and the shuffle width that fits the data; the
    adaptive settings below coalesce small shuffle partitions and split skewed
    join partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, the one every executor can reach.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``). Only a local-mode session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="ledgerflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a writing job.

    ``ledgerflow.output.dir`` chooses the base; otherwise outputs go below the
    shared checkpoint folder. Every call returns a new sub-folder, so runs
    never overwrite each other unless a job reuses the path on purpose.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{shared_dir(spark)}/outputs"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
