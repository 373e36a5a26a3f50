"""Tables that are replaced as a whole: every write adds a version beside the old ones.

A version counts once Spark has committed it (its folder holds ``_SUCCESS``), and
readers take the newest. A run that stops midway therefore leaves the table as it
was, and a job may read the table that it is about to replace. A table has one
writer at a time. Old versions stay until somebody deletes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Number of each version and whether it is complete."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return {}
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return {int(n[1:]): fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS"))
            for n in names if n[:1] == "v" and n[1:].isdigit()}


def _folder(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/v{number:08d}"


def complete_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Number and folder of each complete version."""
    return {n: _folder(path, n) for n, done in _versions(spark, path).items() if done}


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version, or None if there is none yet."""
    complete = complete_versions(spark, path)
    return complete[max(complete)] if complete else None


def write_version(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Replace the table by ``df``, which may read the current version; ``by`` names columns to partition its files by."""
    df.write.partitionBy(*by).parquet(_folder(path, max(_versions(df.sparkSession, path), default=0) + 1))
