"""Folders whose contents change all at once.

Every write goes to a new version below the folder. Readers ask for the newest version that was finished, which an
empty marker file names. The marker appears last and in one step on any filesystem, so a job
that is stopped at any point leaves the old rows or the new ones, never none. Old versions stay for readers that are
still at work; storage rules may delete them later.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_versions"


def _markers(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{MARKERS}")
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    names = sorted(status.getPath().getName() for status in files.listStatus(path)) if files.exists(path) else []
    return files, path, names


def write_version(df: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next version of ``folder`` and return the version's path."""
    name = f"version-{uuid.uuid4().hex}"
    path = f"{folder.rstrip('/')}/{name}"
    df.write.partitionBy(*partition_by).option("compression", "zstd").parquet(path)
    finish(df.sparkSession, folder, name)
    return path


def finish(spark: SparkSession, folder: str, name: str) -> None:
    """Make ``name`` the newest version of ``folder``."""
    files, path, names = _markers(spark, folder)
    number = int(names[-1].split(".")[0]) + 1 if names else 1
    files.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, f"{number:012d}.{name}"), False).close()


def newest(spark: SparkSession, folder: str) -> str:
    """Path of the newest finished version."""
    names = _markers(spark, folder)[2]
    if not names:
        raise FileNotFoundError(f"{folder} has no finished version")
    return f"{folder.rstrip('/')}/{names[-1].split('.', 1)[1]}"
