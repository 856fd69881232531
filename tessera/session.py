"""Session construction and the shared work folder.

Jobs that persist tables (stage copies, published dimensions, summary tables,
vector collections, checkpoints) write below one shared root.  The root is the
folder the cluster names in ``spark.checkpoint.dir``; it must be visible to
every executor, so a machine-local folder is never chosen here.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, **conf: str) -> SparkSession:
    """Session with the settings the jobs assume: UTC, adaptive execution with
    partition coalescing and skew-join splitting, Arrow transfer for pandas
    batches and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        settings[CHECKPOINT_CONF] = checkpoint_dir
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() use the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = sc.getConf().get(CHECKPOINT_CONF, None)
        if configured:
            sc.setCheckpointDir(configured)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    configured = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors; "
        "tessera writes its stage, warehouse and checkpoint data below it")


def work_path(spark: SparkSession, source_root: str, *parts: str) -> str:
    """Path below the shared root, namespaced by the source folder so runs over
    different inputs never overwrite each other's tables."""
    ensure_checkpoint_dir(spark)
    tag = hashlib.md5(source_root.rstrip("/").encode()).hexdigest()[:10]
    return "/".join([shared_root(spark), "tessera", tag, *parts])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
