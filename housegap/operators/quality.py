"""Data-quality checks. Each returns a DataFrame of findings; callers decide
whether a finding is fatal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from housegap.operators.grid import metro_years
from housegap.sources import stores

EXPECTED_FIELDS = 3


def csv_shape_findings(lines: DataFrame, expected_fields: int = EXPECTED_FIELDS) -> DataFrame:
    """Lines (line_no, line) whose comma count + 1 differs from the expected field
    count; quoting is ignored on purpose, so a comma inside a name is reported."""
    fields = (F.length("line") - F.length(F.regexp_replace("line", ",", "")) + 1).cast("long")
    return (lines.select(F.col("line_no").cast("long").alias("line_no"), fields.alias("fields"),
                         "line")
            .filter(F.col("fields") != expected_fields))


def dim_row_count(metros: DataFrame) -> DataFrame:
    """rows, distinct_codes, distinct_areas (exact string comparison), in one pass."""
    return metros.agg(F.count(F.lit(1)).alias("rows"),
                      F.countDistinct("Code").alias("distinct_codes"),
                      F.countDistinct("Area").alias("distinct_areas"))


def duplicate_keys(store_rows: DataFrame, store: str, keys=("Code", "Year")) -> DataFrame:
    """(store, Code, Year, copies, distinct_versions) for keys stored more than once.

    Two aggregations instead of collecting each key's rows: first group by the
    whole row (NULLs and NaNs group together), then by the key.
    """
    keys = list(keys)
    versions = store_rows.groupBy(*store_rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(*keys)
            .agg(F.sum("_n").cast("long").alias("copies"),
                 F.count(F.lit(1)).cast("long").alias("distinct_versions"))
            .filter(F.col("copies") > 1)
            .select(F.lit(store).alias("store"), *keys, "copies", "distinct_versions"))


def panel_completeness(metros: DataFrame, store_rows: DataFrame, store: str,
                       years: Sequence[int]) -> DataFrame:
    """store, expected (metros x years), actual (distinct keys in the request), complete."""
    grid = metro_years(metros, years).select("Code", "Year")
    keys = store_rows.select("Code", "Year").distinct().withColumn("_held", F.lit(1))
    return (grid.join(keys, ["Code", "Year"], "left")
            .agg(F.count(F.lit(1)).cast("long").alias("expected"),
                 F.count("_held").cast("long").alias("actual"))
            .select(F.lit(store).alias("store"), "expected", "actual",
                    (F.col("expected") == F.col("actual")).alias("complete")))


def missing_store_keys(metros: DataFrame, store_rows: DataFrame, years: Sequence[int]) -> DataFrame:
    """Expected (Code, Year) keys with no stored row."""
    return (metro_years(metros, years).select("Code", "Year")
            .join(store_rows.select("Code", "Year"), ["Code", "Year"], "left_anti"))


def request_subset(store_rows: DataFrame, kind: str, codes: DataFrame,
                   years: Sequence[int]) -> DataFrame:
    """The current store restricted to the requested codes and years."""
    cur = stores.conform(stores.current_rows(store_rows, kind), kind)
    return (cur.join(codes.select(F.col(codes.columns[0]).cast("long").alias("Code")),
                     "Code", "left_semi")
            .filter(F.col("Year").isin([int(y) for y in years])).select(*cur.columns))
