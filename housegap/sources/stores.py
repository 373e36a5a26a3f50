"""Annual stores: the wage and permit tables written by earlier runs.

A store holds rows with their ``written_at`` time. Readers see the *current* store:
per (Code, Year) the row written last (ties broken by the larger values), chosen
with a grouped max over a struct so the choice is deterministic and the
aggregate is partial before its shuffle. A store is partitioned by year, and an
update reads and rewrites only the years that it touches (see ``partitions``).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from housegap.functions.ratio import null_nan
from housegap.sources.partitions import current_partitions, partition_name, read_partitions, write_partitions

L, D, S, TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType()
KEYS = ("Code", "Year")

WAGE_STORE = T.StructType([T.StructField(n, t) for n, t in (
    ("Area", S), ("Code", L), ("Year", L), ("Total_Wages", L), ("Real_Total_Wages", D),
    ("Change_Real_Wage", D))])
PERMIT_STORE = T.StructType([T.StructField(n, t) for n, t in (
    ("Area", S), ("Code", L), ("Year", L), ("Total_Permits", D), ("Change_Permit", D))])
STORE_SCHEMAS = {"wages": WAGE_STORE, "permits": PERMIT_STORE}
# Order of "last written" among rows of one key, after written_at.
TIE_BREAK = {"wages": ("Total_Wages", "Real_Total_Wages", "Area"),
             "permits": ("Total_Permits", "Area")}


def with_written_at(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("written_at", TS)])


def conform(df: DataFrame, kind: str, keep_written_at: bool = False) -> DataFrame:
    schema = with_written_at(STORE_SCHEMAS[kind]) if keep_written_at else STORE_SCHEMAS[kind]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def derived_scan(spark: SparkSession, path: str, kind: str = "wages") -> DataFrame:
    """Every stored row with the declared columns, or an empty typed table if absent."""
    schema = STORE_SCHEMAS[kind]
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return conform(spark.read.parquet(path), kind)


def last_written(rows: DataFrame, kind: str, order_first: tuple = ("written_at",)) -> DataFrame:
    """Per (Code, Year), the row written last; returns the declared columns plus written_at."""
    cols = [f.name for f in with_written_at(STORE_SCHEMAS[kind]).fields]
    order = list(order_first) + list(TIE_BREAK[kind])
    payload = [c for c in cols if c not in order and c not in KEYS]
    pick = F.max(F.struct(*order, *payload)).alias("last")
    return (rows.groupBy(*KEYS).agg(pick)
            .select(*[F.col(c) if c in KEYS else F.col(f"last.{c}").alias(c) for c in cols]))


def current_rows(rows: DataFrame, kind: str) -> DataFrame:
    """The current store: one row per key, the latest written (with written_at)."""
    return last_written(conform(rows, kind, keep_written_at=True), kind)


def current_values(rows: DataFrame, kind: str) -> DataFrame:
    """The current store's declared columns; a stored NaN change reads as NULL."""
    cur = conform(current_rows(rows, kind), kind)
    change = "Change_Real_Wage" if kind == "wages" else "Change_Permit"
    return cur.withColumn(change, null_nan(change))


def is_new(spark: SparkSession, path: str) -> bool:
    """Whether a store has never been written."""
    return current_partitions(spark, path) is None


def read_store(spark: SparkSession, path: str, kind: str, initial: DataFrame | None = None,
               years: Collection[str] | None = None) -> DataFrame:
    """Stored rows (with written_at), of some years or all. A store never written holds ``initial``, or nothing."""
    if initial is not None and is_new(spark, path):
        return conform(initial, kind, keep_written_at=True)
    return read_partitions(spark, path, with_written_at(STORE_SCHEMAS[kind]), years)


def write_store(rows: DataFrame, path: str, kind: str, years: Collection[str] | None = None) -> None:
    """Replace the given years, or the whole store, by ``rows``, which may come from the store itself."""
    write_partitions(conform(rows, kind, keep_written_at=True), path, ["Year"], years)


def _touched_years(batch: DataFrame) -> set[str]:
    return {partition_name(row["Year"]) for row in batch.select("Year").distinct().collect()}


def upsert_keep_last(spark: SparkSession, path: str, batch: DataFrame, kind: str) -> DataFrame:
    """Append ``batch`` and keep the last written row per key; returns the current store.

    Only the years of the batch are read and rewritten. Repeated keys that earlier
    writes left in other years stay in the files, and readers of the current store skip them.
    Batch rows without ``written_at`` are stamped with the current time. Among
    rows of equal written_at, batch rows count as written after stored rows.
    """
    if "written_at" not in batch.columns:
        batch = batch.withColumn("written_at", F.current_timestamp())
    batch = conform(batch, kind, keep_written_at=True).withColumn("_batch", F.lit(1))
    years = _touched_years(batch)
    if years:
        stored = read_store(spark, path, kind, years=years).withColumn("_batch", F.lit(0))
        last = last_written(stored.unionByName(batch), kind, order_first=("written_at", "_batch"))
        write_store(last, path, kind, years)
    return current_rows(read_store(spark, path, kind), kind)


def replace_by_key(target: DataFrame, batch: DataFrame, keys=KEYS) -> DataFrame:
    """Target rows whose key is absent from the batch, plus every batch row (repeats kept)."""
    keys = list(keys)
    survivors = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    return survivors.select(*target.columns).unionByName(batch)


def replace_by_key_in_store(spark: SparkSession, path: str, batch: DataFrame, kind: str) -> DataFrame:
    """Replace by key inside a store, which changes as a whole or not at all."""
    batch = conform(batch, kind, keep_written_at=True)
    years = _touched_years(batch)
    if years:
        write_store(replace_by_key(read_store(spark, path, kind, years=years), batch), path, kind, years)
    return read_store(spark, path, kind)
