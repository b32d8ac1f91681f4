"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pins the session time zone to UTC and enables adaptive execution.

    Month buckets and "+90 days" are defined in UTC; in any other session
    time zone month starts would move. Adaptive execution lets Spark coalesce
    small shuffle partitions and split skewed ones at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or publish tables write below it. A local session
    without the setting gets a fresh temporary folder; on a cluster, where no
    machine's own folder is visible to the others, the missing setting is an
    error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _LOCAL_ROOTS.get(id(sc))
    if not root:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="leaseflow-ckpt-")
        _LOCAL_ROOTS[id(sc)] = root
        sc.setCheckpointDir(root)
    elif _LOCAL_ROOTS.get(id(sc)) != root:
        _LOCAL_ROOTS[id(sc)] = root
        sc.setCheckpointDir(root)
    return root


# Checkpoint folders made for sessions that had none configured.
_LOCAL_ROOTS: dict[int, str] = {}


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique location below the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), "leaseflow", purpose, uuid.uuid4().hex)


def discard_at_exit(spark: SparkSession, path: str) -> None:
    """Removes a folder that this session has written when its JVM ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_scratch(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once to the shared folder and returns the written table.

    For tables that several later steps read: they are computed once, and a
    lost executor costs a reread instead of a recomputation. Shuffle files go as
    soon as the table is written, and the folder when the session ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    discard_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)
