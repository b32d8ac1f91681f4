"""Tables that are replaced as a whole.

Each write makes a new version in a folder of its own. Readers take the newest one
that is finished, which Spark marks, so that they find either the old or the new rows
and never a part, also after a job has been stopped in the middle of a write. Older
versions stay until whoever owns the folder removes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def folders(spark: SparkSession, pattern: str, finished: bool = True) -> list[str]:
    """Names of the folders that match a pattern, of unfinished writes only on request."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS") if finished else pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [(file.getPath().getParent() if finished else file.getPath()).getName() for file in found]


def _versions(spark: SparkSession, folder: str, finished: bool) -> list[int]:
    return [int(name.partition("=")[2]) for name in folders(spark, os.path.join(folder, "version=*"), finished)]


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Writes ``df`` as the next version of the table in ``folder``, and reads it back."""
    version = 1 + max(_versions(df.sparkSession, folder, finished=False), default=0)
    path = os.path.join(folder, f"version={version}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def published(spark: SparkSession, folder: str) -> DataFrame:
    """The newest finished version of the table in ``folder``."""
    versions = _versions(spark, folder, finished=True)
    if not versions:
        raise FileNotFoundError(f"no finished version in {folder}")
    return spark.read.parquet(os.path.join(folder, f"version={max(versions)}"))
