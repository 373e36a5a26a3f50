"""Helpers the corpus operators share: stored intermediate tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housegap.session import ship_package, work_path
from housegap.sources.tables import read_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, never a recomputation.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Bytes of text that Spark hands to a Python worker at once, where the session doesn't set a limit.
BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_text_workers(spark: SparkSession) -> None:
    """Make this package importable in Python workers and keep their batches small, as workers hold several copies."""
    ship_package(spark)
    if _BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


#: Size of the bitmaps that let a table skip rows before a shuffle.
BITMAP_SLOTS = 1 << 22


def slot_bitmap(keys: DataFrame) -> DataFrame:
    """One row with ``bits``, which marks the slots that a column of long keys is hashed to.

    Its size is fixed. The more keys there are, the more rows pass that have none
    of them; a join must follow.
    """
    return bitmap_of(keys.select(F.pmod(F.xxhash64(keys.columns[0]), F.lit(BITMAP_SLOTS)).cast("int").alias("slot")))


def bitmap_of(slots: DataFrame) -> DataFrame:
    """One row with the array ``bits`` in which the given values of ``slot`` are marked."""
    words = (slots.groupBy(F.expr("cast(slot div 64 AS int)").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, slot % 64)")).alias("bits")))
    every = slots.sparkSession.range(BITMAP_SLOTS // 64).select(F.col("id").cast("int").alias("word"))
    return stored(every.join(words, "word", "left")
                  .agg(F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("w"))
                  .select(F.col("w.bits").alias("bits")), "bitmap")


def in_bitmap(key: F.Column, bitmap: DataFrame) -> F.Column:
    """Whether the slot of a key is marked."""
    slot = F.pmod(F.xxhash64(key), F.lit(BITMAP_SLOTS))
    return F.getbit(F.element_at(bitmap.scalar(), (F.floor(slot / 64) + 1).cast("int")), (slot % 64).cast("int")) == 1


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Connected components of an undirected graph given as columns ``a`` and ``b`` (long).

    Returns one row (node, component) per node that occurs in an edge; component
    is the smallest node reachable. Alternates two star contractions: every node
    first hands its larger neighbours to its smallest one, then its smaller
    neighbours. Each halves the depth of the graph, so a long chain takes a
    logarithmic number of passes. Minima are pre-aggregated before each shuffle.
    """
    links = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), f"{name}-links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.filter("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .filter("a <> b").distinct())
        links = stored(small, f"{name}-links")
