"""Streaming ingest of wage file lines into the quarterly wage table.

Lines arrive as Parquet files in a landing folder, in any batches and order.
A stateful streaming aggregation keeps, per wage file, the level-40 row with
the least row_no (``min_by`` over a fixed-width buffer, so state stays one
small row per file). Each micro-batch emits only the files it changed
(update mode), and ``foreachBatch`` replaces those keys in the quarterly
detail table, rewriting only the touched years, which change together or not at
all. The aggregation state and the source offsets live in the checkpoint folder,
so a restart resumes without loss, and a replayed batch rewrites the same values.

State is kept for every file without a watermark: downloads can arrive years
late, and the state is one row per file (metros x quarters), not per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from housegap.sources.partitions import partition_name, read_partitions, write_partitions
from housegap.sources.wage_files import METRO_TOTAL_LEVEL, WAGE_FILE_PATTERN, file_keys

DETAIL_SCHEMA = T.StructType([T.StructField("Code", T.LongType()), T.StructField("Year", T.LongType()),
                              T.StructField("Quarter", T.LongType()),
                              T.StructField("Total_Wages", T.LongType())])


def per_file_state(lines: DataFrame) -> DataFrame:
    """Streaming aggregate: per well-named file, first level-40 row and its value."""
    lvl = F.col("agglvl_code") == METRO_TOTAL_LEVEL
    row = F.when(lvl, F.col("row_no").cast("long"))
    return (lines.filter(F.col("file_name").rlike(WAGE_FILE_PATTERN))
            .groupBy("file_name")
            .agg(F.min(row).alias("first_row"),
                 F.min_by(F.when(lvl, F.col("total_qtrly_wages").cast("long")), row).alias("v")))


def _to_detail(changed: DataFrame) -> DataFrame:
    k = file_keys()
    return changed.select(k["Code"].alias("Code"), k["file_year"].alias("Year"),
                          k["file_quarter"].alias("Quarter"), F.col("v").alias("Total_Wages"))


def upsert_detail(spark: SparkSession, out_dir: str, changed: DataFrame) -> None:
    """Replace the changed (Code, Year, Quarter) keys, rewriting touched years."""
    batch = _to_detail(changed).checkpoint()
    years = {partition_name(r["Year"]) for r in batch.select("Year").distinct().collect()}
    if years:
        keep = read_partitions(spark, out_dir, DETAIL_SCHEMA, years).join(
            batch.select("Code", "Year", "Quarter"), ["Code", "Year", "Quarter"], "left_anti").select(*batch.columns)
        write_partitions(keep.unionByName(batch), out_dir, ["Year"], years)


def start(spark: SparkSession, landing_dir: str, schema: T.StructType, out_dir: str,
          checkpoint_dir: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the ingest; returns the StreamingQuery (call awaitTermination or stop)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing_dir)
    writer = (per_file_state(lines).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, _batch_id: upsert_detail(spark, out_dir, df)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_detail(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_partitions(spark, out_dir, DETAIL_SCHEMA)
