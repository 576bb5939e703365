"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "fieldtab",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off.

    On a cluster, leave ``master`` unset so the launcher decides; the
    shuffle partition count then stays at the cluster's setting unless given.
    Adaptive execution coalesces small shuffle partitions towards 256 MB and
    splits skewed ones (a hot EA or id), and streaming state lives in RocksDB
    so that the fieldwork progress stream's deduplication state can grow past
    executor memory.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's ``spark.checkpoint.dir``.

    Jobs write their tables and cut lineage here, so the folder must be one
    every executor can reach (HDFS, object store, shared mount).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    return time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:10]


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the work root for the outputs of one job run."""
    return "/".join([work_root(spark), "fieldtab", *parts, new_run_id()])


def published_path(spark: SparkSession, *parts: str) -> str:
    """The fixed folder under the work root where readers find what a job publishes."""
    return "/".join([work_root(spark), "fieldtab", "published", *parts])
