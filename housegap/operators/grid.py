"""Expected panels of metro and period keys.

Periods are generated per metro row with ``explode(sequence(...))`` rather
than joined in, so the grid is a map-only expansion of the metro table: no
join, no shuffle, and its size is metros times the (parameter-sized) periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from housegap.functions.codes import month_text


def _years(years: Sequence[int]):
    return F.array(*[F.lit(int(y)).cast("long") for y in years])


def metro_years(metros: DataFrame, years: Sequence[int]) -> DataFrame:
    """Code, Area, Year for every metro and requested year."""
    return metros.select("Code", "Area", F.explode(_years(years)).alias("Year"))


def metro_quarters(metros: DataFrame, years: Sequence[int], quarters: Sequence[int]) -> DataFrame:
    """Code, Area, Year, Quarter for every metro, year and requested quarter."""
    q = F.array(*[F.lit(int(x)).cast("long") for x in quarters])
    return metro_years(metros, years).select("Code", "Area", "Year", F.explode(q).alias("Quarter"))


def metro_months(metros: DataFrame, years: Sequence[int],
                 quarters: Sequence[int] = (1, 2, 3, 4)) -> DataFrame:
    """Code, Area, Year, Quarter, Month for every metro, year and month of the quarters."""
    g = metro_quarters(metros, years, quarters)
    months = F.sequence(F.col("Quarter") * 3 - 2, F.col("Quarter") * 3)
    return g.select("Code", "Area", "Year", "Quarter", F.explode(months).alias("Month"))


def period_grid(metros: DataFrame, years: Sequence[int], quarters: Sequence[int]) -> DataFrame:
    """Metro x year x chosen quarter x its months, with two-digit month text."""
    return (metro_months(metros, years, quarters)
            .select("Code", "Area", "Year", "Quarter", "Month",
                    month_text("Month").alias("month_text")))
