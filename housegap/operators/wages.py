"""Wage series: quarterly metro totals, annual totals, real wages and growth."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from housegap.functions.codes import area_code
from housegap.functions.ratio import pct_change
from housegap.operators.grid import metro_quarters
from housegap.sources.wage_files import WAGE_FILE_PATTERN, first_metro_total, file_keys

DEFAULT_YEARS = tuple(range(2014, 2025))
ALL_QUARTERS = (1, 2, 3, 4)


def file_quarter_totals(wage_rows: DataFrame) -> DataFrame:
    """Per well-named wage file: area_code, Year, Quarter, Total_Wages (first level-40 row)."""
    firsts = first_metro_total(wage_rows.filter(F.col("file_name").rlike(WAGE_FILE_PATTERN)))
    k = file_keys()
    return firsts.select(k["area_code"].alias("area_code"), k["file_year"].alias("Year"),
                         k["file_quarter"].alias("Quarter"),
                         F.col("total_qtrly_wages").alias("Total_Wages"))


QUARTERLY_COLUMNS = ("Area", "Code", "Year", "Quarter", "Total_Wages")


def reported_quarters(metros: DataFrame, wage_rows: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                      quarters: Sequence[int] = ALL_QUARTERS) -> DataFrame:
    """``quarterly_wages`` with a column ``reported``: whether the file has a metro-total row, even without a value."""
    grid = metro_quarters(metros, years, quarters).withColumn("area_code", area_code("Code"))
    files = file_quarter_totals(wage_rows).withColumn("_found", F.lit(True))
    return (grid.join(files, ["area_code", "Year", "Quarter"], "left")
            .withColumn("Total_Wages", F.col("Total_Wages").cast("long"))
            .select(*QUARTERLY_COLUMNS, F.col("_found").isNotNull().alias("reported")))


def quarterly_wages(metros: DataFrame, wage_rows: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                    quarters: Sequence[int] = ALL_QUARTERS) -> DataFrame:
    """Area, Code, Year, Quarter, Total_Wages for every metro-quarter of the request.

    A metro's file is found by its area code (``C`` + code div 10), so the
    lookup is an equi-join of two tables of one row per key; Total_Wages is
    NULL when the file, its level-40 row or the value is missing.
    """
    return reported_quarters(metros, wage_rows, years, quarters).drop("reported")


def missing_quarters(metros: DataFrame, wage_rows: DataFrame, years: Sequence[int] = DEFAULT_YEARS,
                     quarters: Sequence[int] = ALL_QUARTERS) -> DataFrame:
    """Metro-quarters whose wage file has no level-40 row or is absent (``file_present``)."""
    grid = metro_quarters(metros, years, quarters).withColumn(
        "file_name", F.format_string("%s_%d_%d.csv", area_code("Code"), "Year", "Quarter"))
    files = wage_rows.groupBy("file_name").agg(F.max(F.col("agglvl_code") == 40).alias("has_total"))
    return (grid.join(files, "file_name", "left").filter("has_total IS NOT TRUE")
            .select("Code", "Area", "Year", "Quarter", F.col("has_total").isNotNull().alias("file_present")))


def annual_wage_totals(quarterly: DataFrame) -> DataFrame:
    """Sum of the non-null quarters per (Area, Code, Year); 0 when all are missing."""
    return (quarterly.groupBy("Area", "Code", "Year")
            .agg(F.coalesce(F.sum("Total_Wages"), F.lit(0)).cast("long").alias("Total_Wages")))


def real_wages(annual: DataFrame, price_index: DataFrame, target_year: int = 2024) -> DataFrame:
    """Adds Real_Total_Wages = Total_Wages * (cpi(target) / cpi(Year)); nominal without a cpi.

    The price index holds one row per year (a fixed-size table), so it is
    broadcast; the multiplication order matches the published series. The job fails
    while it runs if the target year has no price level.
    """
    level = F.max(F.when(F.col("year") == int(target_year), F.col("cpi").cast("double"))).over(Window.partitionBy())
    fail = F.raise_error(F.lit(f"price index has no value for target year {target_year}")).cast("double")
    cpi = F.broadcast(price_index.select(F.col("year").cast("long").alias("Year"),
                                         F.col("cpi").cast("double").alias("_cpi"),
                                         F.coalesce(level, fail).alias("_target")))
    wages = F.col("Total_Wages").cast("double")
    return (annual.join(cpi, "Year", "left")
            .withColumn("Real_Total_Wages",
                        F.when(F.col("_cpi").isNull(), wages)
                        .otherwise(wages * (F.col("_target") / F.col("_cpi"))))
            .drop("_cpi", "_target"))


def growth(df: DataFrame, value: str, out: str, by: str = "Code", order: str = "Year") -> DataFrame:
    """Percent change of ``value`` against the previous row of the same ``by`` key.

    The window is partitioned by the metro key, so the shuffle spreads metros
    over tasks; a metro's annual rows are few (one per year).
    """
    w = Window.partitionBy(by).orderBy(order)
    return df.withColumn(out, pct_change(F.col(value), F.lag(value).over(w)))


def wage_growth(annual_real: DataFrame) -> DataFrame:
    """Adds Change_Real_Wage, grouped by Code and ordered by Year."""
    return growth(annual_real, "Real_Total_Wages", "Change_Real_Wage")


def annual_from_quarters(detail: DataFrame, price_index: DataFrame, target_year: int = 2024) -> DataFrame:
    """Quarterly detail rolled up to annual real wages with growth."""
    annual = wage_growth(real_wages(annual_wage_totals(detail), price_index, target_year))
    return annual.select("Area", "Code", "Year", "Total_Wages", F.col("Real_Total_Wages").cast("double"),
                         F.col("Change_Real_Wage").cast("double"))


def empty_quarters(detail: DataFrame) -> DataFrame:
    """Metro-quarters without a wage."""
    return detail.filter(F.col("Total_Wages").isNull()).select("Area", "Code", "Year", "Quarter")


@dataclass
class WageSeries:
    """Quarterly detail, annual series and the metro-quarters lacking a wage."""
    detail: DataFrame
    annual: DataFrame
    missing: DataFrame


def annual_wage_series(metros: DataFrame, wage_rows: DataFrame, price_index: DataFrame,
                       years: Sequence[int] = DEFAULT_YEARS, quarters: Sequence[int] = ALL_QUARTERS,
                       target_year: int = 2024) -> WageSeries:
    """Annual real wages with growth for every metro and requested year."""
    detail = quarterly_wages(metros, wage_rows, years, quarters)
    return WageSeries(detail, annual_from_quarters(detail, price_index, target_year), empty_quarters(detail))
