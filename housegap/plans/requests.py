"""What an analysis covers: metros, years, quarters and the base year of the cumulative index."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housegap.plans import inputs


@dataclass(frozen=True)
class Request:
    """Metros (Code, Area, Title) and periods to analyse."""
    metros: DataFrame
    years: Sequence[int] = inputs.ANALYSIS_YEARS
    quarters: Sequence[int] = inputs.ALL_QUARTERS
    base_year: int = inputs.BASE_YEAR


def request(spark: SparkSession, root: str, codes: DataFrame | Iterable[int] | None = None, **periods) -> Request:
    """A request for the given metro codes (a list, or a table with the column Code), or for all metros.

    Codes that the metro dimension doesn't hold are ignored. ``periods`` are the other
    fields of a request.
    """
    metros = inputs.metros(spark, root)
    if codes is not None:
        if not isinstance(codes, DataFrame):
            codes = spark.createDataFrame([(int(c),) for c in codes], "Code long")
        metros = metros.join(codes.select(F.col("Code").cast("long")), "Code", "left_semi").select(*metros.columns)
    return Request(metros, **periods)
