"""Incremental maintenance of the annual stores.

For a request (metros x years) the current store is compared with the
expected keys; every metro missing at least one requested year is rebuilt
for all requested years from the raw files, merged with its other stored
years, and its growth recomputed over that merged history (so the first
rebuilt year keeps a real change instead of a gap). Metros with nothing
missing keep their stored values. The store changes as a whole in its last step,
so a run that stops anywhere leaves it as it was and can simply run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housegap.operators.grid import metro_years
from housegap.operators.wages import growth
from housegap.sources import stores
from housegap.sources.tables import written

GROWTH = {"wages": ("Real_Total_Wages", "Change_Real_Wage"),
          "permits": ("Total_Permits", "Change_Permit")}


@dataclass
class EnsureResult:
    """Requested slice of the updated store, rebuilt detail (None if nothing was rebuilt) and missing keys before."""
    annual: DataFrame
    detail: DataFrame | None
    missing_keys: DataFrame
    rebuilt_metros: int
    rows_written: int


def missing_keys(metros: DataFrame, current: DataFrame, years: Sequence[int]) -> DataFrame:
    """Expected (Code, Year) keys absent from the store."""
    return (metro_years(metros, years).select("Code", "Year")
            .join(current.select("Code", "Year"), ["Code", "Year"], "left_anti"))


def rebuild_scope(metros: DataFrame, current: DataFrame, years: Sequence[int]) -> DataFrame:
    """Metros lacking at least one requested year: Code, Area, Title, missing_years."""
    counts = (missing_keys(metros, current, years).groupBy("Code")
              .agg(F.count(F.lit(1)).alias("missing_years")))
    return metros.join(counts, "Code").select("Code", "Area", "Title", "missing_years")


def ensure_annual(spark: SparkSession, store_path: str, kind: str, metros: DataFrame, years: Sequence[int],
                  build: Callable[[DataFrame], DataFrame], roll_up: Callable[[DataFrame], DataFrame],
                  initial: DataFrame | None = None) -> EnsureResult:
    """Make the store cover metros x years; return the requested slice.

    ``build`` gives the detail of some metros for the requested years from the raw
    inputs, ``roll_up`` the annual rows of such detail. A store without any version
    yet starts from the rows of ``initial``.
    """
    value, change = GROWTH[kind]
    years = [int(y) for y in years]
    stored = stores.read_store(spark, store_path, kind, initial)
    current = stores.current_rows(stored, kind)
    missing = missing_keys(metros, current, years).checkpoint()
    codes = missing.select("Code").distinct()
    rebuilt_metros, rows_written, detail = codes.count(), 0, None
    if rebuilt_metros:
        detail = written(build(metros.join(codes, "Code", "left_semi")), f"{store_path}_detail-{uuid.uuid4().hex[:12]}")
        rebuilt = stores.conform(roll_up(detail), kind).drop(change)
        history = (stores.conform(current, kind).join(codes, "Code", "left_semi")
                   .join(rebuilt.select("Code", "Year"), ["Code", "Year"], "left_anti").drop(change))
        fresh = (stores.conform(growth(rebuilt.unionByName(history), value, change), kind)
                 .withColumn("written_at", F.current_timestamp()).checkpoint())
        rows_written = fresh.count()
        current = current.join(codes, "Code", "left_anti").unionByName(fresh)
    if rebuilt_metros or stores.is_new(spark, store_path) or stored.count() > current.count():
        stores.write_store(current, store_path, kind)
    after = stores.current_values(stores.read_store(spark, store_path, kind), kind)
    requested = (after.join(metros.select("Code"), "Code", "left_semi").filter(F.col("Year").isin(years))
                 .select(*after.columns))
    return EnsureResult(requested, detail, missing, rebuilt_metros, rows_written)
