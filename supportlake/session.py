"""Session helpers: a local session for development and shared folders.

Library code never picks a machine-local temporary folder.  Stored tables go
under the session's warehouse folder and lineage cuts under the session's
checkpoint folder, both of which a cluster points at shared storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "supportlake", warehouse_dir: str | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs expect.

    On a cluster, create the session with the cluster's own configuration
    instead; nothing in the library depends on the settings made here except
    that adaptive query execution is on.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where stored tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder named by ``spark.checkpoint.dir``.

    When the session has none, one is set beside the warehouse, which is the
    shared location the session already writes tables to.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or f"{warehouse_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def namespace_for(source_dir: str) -> str:
    """A stable, readable namespace for tables derived from one input folder."""
    base = source_dir.rstrip("/").split("/")[-1] or "root"
    safe = "".join(ch if ch.isalnum() else "_" for ch in base)
    digest = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:8]
    return f"helpdesk_{safe}_{digest}"
