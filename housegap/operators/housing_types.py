"""What kind of housing a metro permits: units by building size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from housegap.functions.ratio import ratio
from housegap.operators.grid import metro_years

SIZES = ("Unit1", "Unit2", "Unit3_4", "Unit5p")


def housing_type_mix(metros: DataFrame, records: DataFrame, years: Sequence[int]) -> DataFrame:
    """Units per metro and year in buildings of one, two to four, and more units, and the share of the latter two.

    ``records`` are month records with their units by building size. Each month counts
    through its first record of the metro, and only if all four numbers are known;
    ``months`` says how many months that were.
    """
    first = (records.groupBy(F.col("CBSA").alias("Code"), "Year", "Month")
             .agg(F.min(F.struct("path", "ord", *SIZES)).alias("first")).select("Code", "Year", "first.*")
             .dropna(subset=list(SIZES)))
    sums = first.groupBy("Code", "Year").agg(F.count("*").alias("months"), *[F.sum(c).alias(c) for c in SIZES])
    small = F.col("Unit2") + F.col("Unit3_4")
    return (metro_years(metros, years).join(sums, ["Code", "Year"], "left")
            .select("Area", "Code", "Year", F.coalesce("months", F.lit(0)).alias("months"), F.col("Unit1").alias("Units_1"),
                    small.alias("Units_2_4"), F.col("Unit5p").alias("Units_5p"))
            .withColumn("Multi_Share", ratio(F.col("Units_2_4") + F.col("Units_5p"),
                                             F.col("Units_1") + F.col("Units_2_4") + F.col("Units_5p"))))
