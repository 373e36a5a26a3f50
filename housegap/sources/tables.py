"""Access to the input tables of one data folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from housegap.sources.versions import current_version, write_version

INPUT_TABLES = (
    "metro_areas", "price_index", "wage_file_rows", "permit_report_files",
    "permit_sheet_rows", "annual_wage_store", "annual_permit_store", "cache_files",
    "wage_csv_files", "permit_workbooks",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one input table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, so that later steps never compute it again.

    A table that exists is replaced by a new version, so a job can run again over its own folder.
    """
    write_version(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(current_version(df.sparkSession, path))


def metros(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metro_areas").select("Code", "Area", "Title")
