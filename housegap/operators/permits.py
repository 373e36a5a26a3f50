"""Permit series: monthly metro totals, annual totals and growth."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from housegap.operators.grid import metro_months
from housegap.operators.wages import ALL_QUARTERS, DEFAULT_YEARS, growth


def first_record_per_month(records: DataFrame) -> DataFrame:
    """Per (CBSA, Year, Month), the Total of the first record by (path, ord).

    A grouped min over (path, ord, Total) structs: partial aggregation keeps
    the shuffle at one row per key and input partition.
    """
    return (records.groupBy("CBSA", "Year", "Month")
            .agg(F.min(F.struct("path", "ord", F.col("Total").alias("v"))).alias("first"))
            .select(F.col("CBSA").alias("Code"), "Year", "Month",
                    F.col("first.v").cast("long").alias("Total_Permits")))


MONTHLY_COLUMNS = ("Area", "Code", "Year", "Quarter", "Month", "Total_Permits")


def reported_months(metros: DataFrame, records: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                    quarters: Sequence[int] = ALL_QUARTERS) -> DataFrame:
    """``monthly_permits`` with a column ``reported``: whether the month has any record of the metro."""
    firsts = first_record_per_month(records).withColumn("_found", F.lit(True))
    return (metro_months(metros, years, quarters).join(firsts, ["Code", "Year", "Month"], "left")
            .select(*MONTHLY_COLUMNS, F.col("_found").isNotNull().alias("reported")))


def monthly_permits(metros: DataFrame, records: DataFrame,
                    years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Area, Code, Year, Quarter, Month, Total_Permits for every metro-month.

    ``records`` are normalised month records with origin columns (path, ord).
    Total_Permits is NULL when the month has no record for the metro.
    """
    return reported_months(metros, records, years).drop("reported")


def missing_months(metros: DataFrame, records: DataFrame,
                   years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Metro-months with no record at all (a NULL Total still counts as present)."""
    present = records.select(F.col("CBSA").alias("Code"), "Year", "Month")
    return (metro_months(metros, years).join(present, ["Code", "Year", "Month"], "left_anti")
            .select("Code", "Area", "Year", "Month"))


def annual_permit_totals(monthly: DataFrame) -> DataFrame:
    """Sum of the non-null months per (Area, Code, Year) as a double; 0.0 when none."""
    return (monthly.groupBy("Area", "Code", "Year")
            .agg(F.coalesce(F.sum("Total_Permits"), F.lit(0)).cast("double").alias("Total_Permits")))


def permit_growth(annual: DataFrame) -> DataFrame:
    """Adds Change_Permit, grouped by Code and ordered by Year."""
    return growth(annual, "Total_Permits", "Change_Permit")


def annual_from_months(detail: DataFrame) -> DataFrame:
    """Monthly detail rolled up to annual permits with growth."""
    return permit_growth(annual_permit_totals(detail)).select(
        "Area", "Code", "Year", "Total_Permits", F.col("Change_Permit").cast("double"))


@dataclass
class PermitSeries:
    """Monthly detail, annual series and the metro-months without any record."""
    detail: DataFrame
    annual: DataFrame
    missing: DataFrame


def annual_permit_series(metros: DataFrame, records: DataFrame,
                         years: Sequence[int] = DEFAULT_YEARS) -> PermitSeries:
    """Annual permits with growth for every metro and requested year."""
    detail = monthly_permits(metros, records, years)
    return PermitSeries(detail, annual_from_months(detail), missing_months(metros, records, years))
