"""Shared input wiring for the jobs: tables of one data folder and the
normalised permit records both report eras feed into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housegap.sources import permit_months
from housegap.sources.tables import read_table

# Request used by the analysis jobs: years 2014-2024, all quarters, base year 2015.
ANALYSIS_YEARS = tuple(range(2014, 2025))
ALL_QUARTERS = (1, 2, 3, 4)
BASE_YEAR = 2015
TARGET_YEAR = 2024


def metros(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "metro_areas").select(
        F.col("Code").cast("long").alias("Code"), "Area", "Title")


def wage_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wage_file_rows")


def price_index(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_index")


def permit_records(spark: SparkSession, root: str, with_cache: bool = False) -> DataFrame:
    """Normalised permit records with origin columns (path, ord) from both eras."""
    reports = read_table(spark, root, "permit_report_files").select("path", "content")
    grid = read_table(spark, root, "permit_sheet_rows").select("path", "row_no", "cells")
    cache = read_table(spark, root, "cache_files").select("path") if with_cache else None
    return permit_months.month_records(reports, grid, cache)
