"""Streaming ingest of permit reports and workbook rows into monthly totals.

Two landing folders receive report files (path, content) and workbook grid
rows (path, row_no, cells) in any batches and order. Both streams are
unioned into one, so a single ``foreachBatch`` owns the stores. Each batch

1. appends new grid rows to a grid store keyed by (path, row_no) (replayed
   rows are copies and deduplicate),
2. re-reads the touched workbooks whole from that store, since a header row
   may arrive after the body rows, and parses touched reports,
3. replaces those files' records in a record store partitioned by month,
4. recomputes the first record per metro for the touched months and
   replaces them in the monthly table.

Every step recomputes from stored rows, so a batch replayed after a restart
writes the same result. Only touched months are rewritten; in each table they change
together or not at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from housegap.operators.permits import first_record_per_month
from housegap.sources import permit_months
from housegap.sources.partitions import partition_name, read_partitions, write_partitions

UNION_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("content", T.BinaryType()),
    T.StructField("row_no", T.LongType()), T.StructField("cells", T.ArrayType(T.StringType()))])
GRID_STORE = T.StructType([*[f for f in UNION_SCHEMA if f.name != "content"],
                           T.StructField("Year", T.LongType()), T.StructField("Month", T.LongType())])
RECORD_STORE = T.StructType([T.StructField(n, T.StringType() if n in ("Name", "group", "path") else T.LongType()) for n in
                             ("Year", "Month", "CBSA", "Name", "Total", "group", "path", "ord")])
MONTH = ("Year", "Month")
MONTHLY_SCHEMA = T.StructType([T.StructField(n, T.LongType()) for n in
                               ("Code", "Year", "Month", "Total_Permits")])


def _month_of(path_col):
    m = F.regexp_extract(path_col, r"(\d{4})(\d{2})\.(txt|xls)$", 0)
    return (F.substring(m, 1, 4).try_cast("long"), F.substring(m, 5, 2).try_cast("long"))


def _months(rows: DataFrame) -> set[str]:
    """Names of the months of some rows."""
    return {partition_name(*row) for row in rows.select(*MONTH).distinct().collect()}


def process_batch(spark: SparkSession, batch: DataFrame, state_dir: str, out_dir: str,
                  codes: DataFrame, years: Sequence[int]) -> None:
    grid_dir, rec_dir = f"{state_dir}/grid", f"{state_dir}/records"
    y, m = _month_of(F.col("path"))
    batch = batch.withColumn("Year", y).withColumn("Month", m).checkpoint()
    months = _months(batch)
    if not months:
        return
    reports = batch.filter(F.col("content").isNotNull()).select("path", "content").dropDuplicates(["path"])
    rows = batch.filter(F.col("cells").isNotNull()).select(*GRID_STORE.names)
    if new := _months(rows):
        held = read_partitions(spark, grid_dir, GRID_STORE, new)
        write_partitions(held.unionByName(rows).dropDuplicates(["path", "row_no"]), grid_dir, MONTH, new)
    touched_paths = batch.select("path").distinct()
    grid = read_partitions(spark, grid_dir, GRID_STORE, months).join(touched_paths, "path", "left_semi")
    fresh = permit_months.text_month_records(reports).unionByName(
        permit_months.sheet_month_records(grid.select("path", "row_no", "cells"))).select(*RECORD_STORE.names)
    old = read_partitions(spark, rec_dir, RECORD_STORE, months).join(touched_paths, "path", "left_anti")
    write_partitions(old.select(*RECORD_STORE.names).unionByName(fresh), rec_dir, MONTH, months)
    monthly = (first_record_per_month(read_partitions(spark, rec_dir, RECORD_STORE, months))
               .join(codes, "Code", "left_semi")
               .filter(F.col("Year").isin([int(v) for v in years]))
               .select("Code", "Year", "Month", "Total_Permits"))
    write_partitions(monthly, out_dir, MONTH, months)


def start(spark: SparkSession, reports_dir: str, rows_dir: str, out_dir: str, state_dir: str,
          checkpoint_dir: str, codes: DataFrame, years: Sequence[int],
          report_schema: T.StructType, rows_schema: T.StructType, available_now: bool = True,
          max_files_per_trigger: int | None = None):
    """Start the ingest over both landing folders; returns the StreamingQuery."""
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    rep = spark.readStream.schema(report_schema).options(**limit).parquet(reports_dir)
    grid = spark.readStream.schema(rows_schema).options(**limit).parquet(rows_dir)
    both = (rep.select("path", "content", F.lit(None).cast("long").alias("row_no"),
                       F.lit(None).cast("array<string>").alias("cells"))
            .unionByName(grid.select("path", F.lit(None).cast("binary").alias("content"),
                                     F.col("row_no").cast("long"), "cells")))
    codes = codes.select(F.col("Code").cast("long").alias("Code")).distinct()
    writer = (both.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, _id: process_batch(spark, df, state_dir, out_dir, codes, years)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_monthly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored totals. A suppressed total is stored as NULL, so that it replaces an older value, and left out here."""
    return read_partitions(spark, out_dir, MONTHLY_SCHEMA).filter("Total_Permits IS NOT NULL")
