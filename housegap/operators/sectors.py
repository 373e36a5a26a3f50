"""Finer levels of the wage files: ownership totals as a check, industry sectors as an explanation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from housegap.functions.codes import area_code
from housegap.functions.ratio import ratio
from housegap.operators import wages
from housegap.sources.wage_files import METRO_TOTAL_LEVEL, WAGE_FILE_PATTERN, file_keys

#: Aggregation levels of the totals by ownership, and by ownership and industry sector.
OWNERSHIP_LEVEL = 41
SECTOR_LEVEL = 44
#: Dollars by which a total may differ from the sum of its rounded parts.
ROUNDING = 4


def _first_lines(lines: DataFrame, level: int, *keys: str) -> DataFrame:
    """Per file and key, the line with the least row_no: its ``value`` (null if undisclosed) and known ``wages``."""
    total = F.col("total_qtrly_wages").cast("long")
    hidden = (F.coalesce("disclosure_code", F.lit("")) == "N") | total.isNull()
    first = F.min(F.struct(F.col("row_no").cast("long").alias("row_no"), total.alias("wages"), hidden.alias("hidden"))).alias("first")
    return (lines.filter((F.col("agglvl_code") == level) & F.col("file_name").rlike(WAGE_FILE_PATTERN))
            .groupBy("file_name", *keys).agg(first).select("file_name", *keys, "first.wages", "first.hidden"))


def _by_file(rows: DataFrame) -> DataFrame:
    k = file_keys()
    return rows.withColumns({"area_code": k["area_code"], "Year": k["file_year"], "Quarter": k["file_quarter"]}).drop("file_name")


def wage_total_check(quarterly: DataFrame, wage_rows: DataFrame) -> DataFrame:
    """Each metro-quarter's total (``quarterly``) against the sum of its ownership totals.

    ``status`` is the first that applies: no_total, undisclosed (an ownership total is
    missing or withheld), match (up to rounding) or differs. ``totals_found`` counts
    the different totals in the file. Repeated lines make no difference.
    """
    keys = ["area_code", "Year", "Quarter"]
    totals = _by_file(wage_rows.filter((F.col("agglvl_code") == METRO_TOTAL_LEVEL) & F.col("file_name").rlike(WAGE_FILE_PATTERN))
                      .groupBy("file_name").agg(F.countDistinct("total_qtrly_wages").alias("totals_found")))
    owners = _by_file(_first_lines(wage_rows, OWNERSHIP_LEVEL, "own_code").groupBy("file_name")
                      .agg(F.sum("wages").alias("Ownership_Wages"), F.max("hidden").alias("hidden")))
    gap = F.abs(F.col("Ownership_Wages") - F.col("Total_Wages"))
    status = (F.when(F.col("Total_Wages").isNull(), "no_total").when(F.coalesce("hidden", F.lit(True)), "undisclosed")
              .when(gap <= ROUNDING, "match").otherwise("differs"))
    return (quarterly.withColumn("area_code", area_code("Code")).join(totals, keys, "left").join(owners, keys, "left")
            .select("Area", "Code", "Year", "Quarter", "Total_Wages", F.coalesce("totals_found", F.lit(0)).alias("totals_found"),
                    "Ownership_Wages", status.alias("status")))


def industry_wage_growth(metros: DataFrame, wage_rows: DataFrame, annual: DataFrame, price_index: DataFrame,
                         years: Sequence[int], target_year: int) -> DataFrame:
    """Percentage points that each industry sector adds to a metro's real wage growth, from the second year on.

    ``annual`` is the annual wage series of the same metros and years. A sector's wages
    are null where a part is undisclosed, and then it contributes to the row ``rest``,
    which holds what the known sectors leave, so that all contributions of a metro and
    year add up to its growth.
    """
    lines = _by_file(_first_lines(wage_rows, SECTOR_LEVEL, "own_code", "industry_code"))
    sectors = (lines.groupBy("area_code", "Year", F.col("industry_code").alias("sector"))
               .agg(F.when(~F.max("hidden"), F.sum("wages")).alias("Wages")))
    codes = metros.select("Code", "Area", area_code("Code").alias("area_code"))
    held = codes.join(sectors, "area_code").filter(F.col("Year").isin([int(y) for y in years])).drop("area_code")
    # A sector found in a year also has a row in the next one, with no wages if it is gone.
    both = (held.withColumn("found", F.lit(True))
            .unionByName(held.filter(F.col("Year") < max(years)).select("Code", "Area", (F.col("Year") + 1).alias("Year"), "sector",
                                                                       F.lit(0).cast("long").alias("Wages"), F.lit(False).alias("found"))))
    panel = both.groupBy("Code", "Area", "Year", "sector").agg(F.max(F.struct("found", "Wages")).alias("row")).select(
        "Code", "Area", "Year", "sector", "row.*")
    real = wages.real_wages(panel.withColumnRenamed("Wages", "Total_Wages"), price_index, target_year)
    # Without a row in the year before, the sector had no wages then.
    order = Window.partitionBy("Code", "sector").orderBy("Year")
    follows = F.lag("Year").over(order) == F.col("Year") - 1
    before = F.when(follows, F.lag("Real_Total_Wages").over(order)).otherwise(0.0)
    totals = annual.select("Code", (F.col("Year") + 1).alias("Year"), F.col("Real_Total_Wages").alias("base"))
    points = (real.withColumn("change", F.col("Real_Total_Wages") - before).filter(F.col("Year") > min(years))
              .join(totals, ["Code", "Year"], "left")
              .select("Area", "Code", "Year", "sector", F.col("Total_Wages").alias("Wages"),
                      F.when(F.col("base") != 0, ratio("change", "base") * 100).alias("Contribution")))
    known = points.groupBy("Code", "Year").agg(F.sum("Wages").alias("known"), F.sum("Contribution").alias("explained"))
    rest = (annual.filter(F.col("Year") > min(years)).join(known, ["Code", "Year"], "left").join(totals, ["Code", "Year"], "left")
            .select("Area", "Code", "Year", F.lit("rest").alias("sector"),
                    (F.col("Total_Wages") - F.coalesce("known", F.lit(0))).alias("Wages"),
                    F.when(F.col("base") != 0, F.col("Change_Real_Wage") - F.coalesce("explained", F.lit(0.0))).alias("Contribution")))
    return points.unionByName(rest)
