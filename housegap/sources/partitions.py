"""Tables that are replaced partition by partition.

A write puts the new partitions into a folder of its own and then adds one small
commit file, which names the current folder of every partition. Readers follow the
newest commit. A write that stops midway therefore changes nothing, untouched
partitions are neither read nor rewritten, and a job may read the partitions that it
is about to replace. A table has one writer at a time: of two that commit the same
number, the second fails. Replaced folders stay until somebody deletes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Folder level that holds a partition; the partitioning columns stay in its files as well.
_LEVEL = "_part"


def _files(spark: SparkSession, path: str):
    """The file system of a path, and a maker of paths in it."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def _last_commit(spark: SparkSession, path: str) -> int:
    fs, make = _files(spark, path)
    folder = make(f"{path}/commits")
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return max((int(name) for name in names if name.isdigit()), default=0)


def current_partitions(spark: SparkSession, path: str) -> dict[str, str] | None:
    """Folder of each partition below ``path``, or None if the table has never been written."""
    number = _last_commit(spark, path)
    if not number:
        return None
    fs, make = _files(spark, path)
    commit = fs.open(make(f"{path}/commits/{number:08d}"))
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(commit, "UTF-8"))
    finally:
        commit.close()


def partition_name(*values) -> str:
    """Name of the partition with the given values of the partitioning columns."""
    return "-".join("none" if v is None else str(v) for v in values)


def read_partitions(spark: SparkSession, path: str, schema: T.StructType,
                    names: Collection[str] | None = None) -> DataFrame:
    """The table, or only the partitions of the given names. One that was never written is empty."""
    held = current_partitions(spark, path) or {}
    folders = [f"{path}/{folder}" for name, folder in held.items() if names is None or name in names]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_partitions(df: DataFrame, path: str, by: Sequence[str], touched: Collection[str] | None = None) -> None:
    """Replace the partitions named in ``touched``, or the whole table, by the rows of ``df``.

    Rows may come from the table itself. A touched partition without rows is gone afterwards.
    """
    spark = df.sparkSession
    held = {} if touched is None else current_partitions(spark, path) or {}
    number, folder = _last_commit(spark, path) + 1, f"rows-{uuid.uuid4().hex[:12]}"
    name = F.concat_ws("-", *[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in by])
    (df.withColumn(_LEVEL, name).hint("rebalance", _LEVEL).write.partitionBy(_LEVEL).parquet(f"{path}/{folder}"))
    fs, make = _files(spark, path)
    new = [status.getPath().getName() for status in fs.listStatus(make(f"{path}/{folder}")) if status.isDirectory()]
    written = {n.partition("=")[2]: f"{folder}/{n}" for n in new if n.startswith(f"{_LEVEL}=")}
    if touched is not None and not written.keys() <= set(touched):
        raise ValueError(f"rows of partitions that were not to be replaced: {sorted(written.keys() - set(touched))}")
    kept = {n: place for n, place in held.items() if n not in (touched or ())}
    draft, final = make(f"{path}/commits/draft-{folder}"), make(f"{path}/commits/{number:08d}")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(kept | written, sort_keys=True), "utf-8"))
    out.close()
    if not fs.rename(draft, final):
        raise RuntimeError(f"another writer has committed number {number} of {path}")
