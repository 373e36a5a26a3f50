"""Row numbers over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name``, the position from 1 on in the given order.

    Rows are dealt into ranges, numbered within each range, and shifted by the
    sizes of the ranges before; only those sizes (a row per range) meet in one task.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranges.withColumn("_place", place).join(shifts, "_range")
            .select(*df.columns, (F.col("_place") + F.col("_shift")).cast("long").alias(name)))
