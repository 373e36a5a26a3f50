"""Comparisons of one state of the panel with another: coverage, stale stores, revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from housegap.sources.wage_files import METRO_TOTAL_LEVEL


def coverage(quarters: DataFrame, months: DataFrame) -> DataFrame:
    """Per metro-year, how many wage quarters and permit months have a value.

    ``permit_state`` tells a real zero from a gap; growth is usable where this year
    and the one before are complete.
    """
    wages = quarters.groupBy("Area", "Code", "Year").agg(F.count("Total_Wages").alias("wage_quarters"))
    permits = months.groupBy("Code", "Year").agg(F.count("Total_Permits").alias("permit_months"),
                                                 F.sum("Total_Permits").alias("Total_Permits"))
    n = F.col("permit_months")
    state = (F.when(n == 0, "gap").when(n < 12, "partial")
             .when(F.col("Total_Permits") == 0, "zero").otherwise("full"))
    complete = (F.col("wage_quarters") == 4) & (n == 12)
    before = F.lag(complete).over(Window.partitionBy("Code").orderBy("Year"))
    return wages.join(permits, ["Code", "Year"]).select(
        "Area", "Code", "Year", "wage_quarters", "permit_months", "Total_Permits", state.alias("permit_state"),
        (complete & F.coalesce(before, F.lit(False))).alias("growth_usable"))


def store_drift(stored: DataFrame, fresh: DataFrame, store: str, total: str) -> DataFrame:
    """Stored against freshly built totals per (Code, Year) found on either side."""
    held = stored.select("Code", "Year", F.col(total).cast("double").alias("stored_total"), F.lit(True).alias("_held"))
    built = fresh.select("Code", "Year", F.col(total).cast("double").alias("fresh_total"), F.lit(True).alias("_built"))
    status = (F.when(F.col("_held").isNull(), "missing").when(F.col("_built").isNull(), "orphan")
              .when(F.col("stored_total").eqNullSafe(F.col("fresh_total")), "same").otherwise("stale"))
    return held.join(built, ["Code", "Year"], "full").select(
        F.lit(store).alias("store"), "Code", "Year", "stored_total", "fresh_total", status.alias("status"))


def revised_quarters(lines: DataFrame) -> DataFrame:
    """area_code, Year, Quarter and the first metro-level total by path and line_no."""
    first = F.min(F.struct("path", "line_no", "total_qtrly_wages")).alias("first")
    return (lines.filter(F.col("agglvl_code") == METRO_TOTAL_LEVEL).groupBy("area_code", "year", "quarter").agg(first)
            .select("area_code", F.col("year").alias("Year"), F.col("quarter").alias("Quarter"),
                    F.col("first.total_qtrly_wages").alias("Total_Wages")))


def apply_revisions(detail: DataFrame, revisions: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``detail`` with revised values in place of old ones; a null revision changes nothing."""
    new = revisions.select(*keys, F.col(value).alias("_revised"))
    return detail.join(new, keys, "left").withColumn(value, F.coalesce("_revised", value)).select(*detail.columns)


def impact(before: DataFrame, after: DataFrame) -> DataFrame:
    """Annual metrics before and after the revisions, side by side."""
    revised = after.select("Code", "Year", F.col("Total_Wages").alias("Revised_Wages"),
                           F.col("Total_Permits").alias("Revised_Permits"),
                           F.col("Zoning_Pressure").alias("Revised_Pressure"))
    return before.join(revised, ["Code", "Year"]).select(
        "Area", "Code", "Year", "Total_Wages", "Revised_Wages", "Total_Permits", "Revised_Permits",
        "Zoning_Pressure", "Revised_Pressure")
