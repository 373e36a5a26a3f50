"""The metro dimension: typed load and replacement of the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from housegap.sources.tables import written

DIM_SCHEMA = T.StructType([T.StructField("Code", T.LongType()),
                           T.StructField("Area", T.StringType()),
                           T.StructField("Title", T.StringType())])


def typed(metros: DataFrame) -> DataFrame:
    """Code as long; Area and Title exactly as given."""
    return metros.select(F.col("Code").cast("long").alias("Code"),
                         F.col("Area").cast("string").alias("Area"),
                         F.col("Title").cast("string").alias("Title"))


def read_metro_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the shipped metro CSV (header Code,Area,Title) with the declared schema."""
    return (spark.read.option("header", "true").option("encoding", "UTF-8")
            .schema(DIM_SCHEMA).csv(path))


def replace_dimension(metros: DataFrame, path: str) -> DataFrame:
    """Replace the stored dimension (never append) and return it as stored."""
    return written(typed(metros), path)


def sample(metros: DataFrame, n: int = 5) -> DataFrame:
    """A small sample of dimension rows for a sanity check (first n by Code)."""
    return typed(metros).orderBy("Code").limit(n)
