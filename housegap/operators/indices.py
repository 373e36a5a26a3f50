"""The two indices: annual zoning pressure and the cumulative structural gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from housegap.functions.ratio import growth_factor, ratio

ANNUAL_METRICS_COLUMNS = ("Area", "Code", "Year", "Total_Wages", "Real_Total_Wages",
                          "Change_Real_Wage", "Total_Permits", "Change_Permit",
                          "Wage_Index", "Permit_Index", "Zoning_Pressure")
CUMULATIVE_COLUMNS = ("Area", "Code", "Year", "Real_Total_Wages", "Total_Permits", "Base_Wage",
                      "Base_Permits", "Cumul_Wage_Index", "Cumul_Permit_Index", "Structural_Gap")


def annual_join(wages: DataFrame, permits: DataFrame, keys=("Area", "Code", "Year"),
                suffixes=("_wage", "_permit")) -> DataFrame:
    """Inner join on the keys; other columns present on both sides get side suffixes."""
    keys = list(keys)
    clash = [c for c in wages.columns if c in permits.columns and c not in keys]
    w = wages.select(*keys, *[F.col(c).alias(c + suffixes[0] if c in clash else c)
                              for c in wages.columns if c not in keys])
    p = permits.select(*keys, *[F.col(c).alias(c + suffixes[1] if c in clash else c)
                                for c in permits.columns if c not in keys])
    return w.join(p, keys, "inner")


def with_indices(joined: DataFrame) -> DataFrame:
    """Adds Wage_Index, Permit_Index and Zoning_Pressure from the two changes."""
    return (joined
            .withColumn("Wage_Index", growth_factor("Change_Real_Wage"))
            .withColumn("Permit_Index", growth_factor("Change_Permit"))
            .withColumn("Zoning_Pressure", ratio("Wage_Index", "Permit_Index")))


def zoning_pressure(annual_wages: DataFrame, annual_permits: DataFrame) -> DataFrame:
    """Annual metrics: the annual join of both series with the three indices."""
    w = annual_wages.select("Area", "Code", "Year", "Total_Wages", "Real_Total_Wages",
                            "Change_Real_Wage")
    p = annual_permits.select("Area", "Code", "Year", "Total_Permits", "Change_Permit")
    return with_indices(annual_join(w, p)).select(*ANNUAL_METRICS_COLUMNS)


def base_values(joined: DataFrame, base_year: int) -> DataFrame:
    """Attach each metro's base-year Real_Total_Wages and Total_Permits (NULL if absent).

    A windowed max over the metro's rows picks the base row without a second
    join; a metro with two base-year rows fails the job while it runs.
    """
    w = Window.partitionBy("Code")
    is_base = F.col("Year") == int(base_year)
    repeated = F.count(F.when(is_base, F.lit(1))).over(w) > 1
    fail = F.raise_error(F.concat(F.lit(f"repeated base year {base_year} for metro "),
                                  F.col("Code").cast("string")))

    def base(col):
        return F.when(repeated, fail).otherwise(F.max(F.when(is_base, F.col(col))).over(w))
    return (joined.withColumn("Base_Wage", base("Real_Total_Wages").cast("double"))
            .withColumn("Base_Permits", base("Total_Permits").cast("double")))


def cumulative_join(annual_wages: DataFrame, annual_permits: DataFrame, base_year: int) -> DataFrame:
    """Join on (Code, Year), Area from wages, with base-year values attached (all years)."""
    w = annual_wages.select("Area", "Code", "Year", "Real_Total_Wages")
    p = annual_permits.select("Code", "Year", "Total_Permits")
    joined = w.join(p, ["Code", "Year"], "inner")
    return base_values(joined, base_year).select("Area", "Code", "Year", "Real_Total_Wages",
                                                 "Total_Permits", "Base_Wage", "Base_Permits")


def base_year_duplicates(joined: DataFrame, base_year: int) -> DataFrame:
    """Metros with more than one base-year row: Code, rows."""
    return (joined.filter(F.col("Year") == int(base_year)).groupBy("Code")
            .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1))


def structural_gap(annual_wages: DataFrame, annual_permits: DataFrame, base_year: int) -> DataFrame:
    """Cumulative wage index over cumulative permit index from the base year on.

    Fails when a metro has two base-year rows, since its gap would be ambiguous.
    """
    cj = cumulative_join(annual_wages, annual_permits, base_year)
    return (cj.filter(F.col("Year") >= int(base_year))
            .withColumn("Cumul_Wage_Index", ratio("Real_Total_Wages", "Base_Wage"))
            .withColumn("Cumul_Permit_Index", ratio("Total_Permits", "Base_Permits"))
            .withColumn("Structural_Gap", ratio("Cumul_Wage_Index", "Cumul_Permit_Index"))
            .select(*CUMULATIVE_COLUMNS))


def base_year_rows(annual_wages: DataFrame, annual_permits: DataFrame, base_year: int) -> DataFrame:
    """Joined rows from the base year on, with the metro's base-year values."""
    return (cumulative_join(annual_wages, annual_permits, base_year)
            .filter(F.col("Year") >= int(base_year)))
