"""Warehouse jobs: stores kept up to date incrementally, marts published by
key, the metro dimension replaced with its sanity checks, and the raw lake."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housegap.operators import incremental, indices, permits, quality, wages
from housegap.operators.grid import metro_quarters
from housegap.operators.numbering import numbered
from housegap.operators.scorecard import METRO_SCORECARD
from housegap.plans import inputs
from housegap.plans.requests import Request, request
from housegap.session import work_path
from housegap.sources import cache_listing, lake, marts, metro_dim, stores, wage_csv
from housegap.sources.tables import read_table, written

log = logging.getLogger(__name__)


def ensure_wages(spark: SparkSession, root: str, store_path: str, wanted: Request,
                 wage_rows: DataFrame | None = None, initial: DataFrame | None = None) -> incremental.EnsureResult:
    """Make the wage store cover a request, from the folder's wage lines or the given ones."""
    rows = inputs.wage_rows(spark, root) if wage_rows is None else wage_rows
    prices = inputs.price_index(spark, root)
    return incremental.ensure_annual(
        spark, store_path, "wages", wanted.metros, wanted.years,
        lambda scope: wages.quarterly_wages(scope, rows, wanted.years, wanted.quarters),
        lambda detail: wages.annual_from_quarters(detail, prices, inputs.TARGET_YEAR), initial)


def ensure_permits(spark: SparkSession, root: str, store_path: str, wanted: Request,
                   initial: DataFrame | None = None) -> incremental.EnsureResult:
    """Make the permit store cover a request, with the months of its quarters."""
    return incremental.ensure_annual(
        spark, store_path, "permits", wanted.metros, wanted.years,
        lambda scope: permits.reported_months(scope, inputs.permit_records(spark, root), wanted.years,
                                              wanted.quarters).drop("reported"),
        permits.annual_from_months, initial)


def ensure_annual_wages(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Incremental annual wages. A new store starts from the stored wage table."""
    return ensure_wages(spark, root, store_path or work_path(spark, "wages_store"), request(spark, root),
                        initial=read_table(spark, root, "annual_wage_store")).annual


def ensure_annual_permits(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Incremental annual permits. A new store starts from the stored permit table."""
    return ensure_permits(spark, root, store_path or work_path(spark, "permits_store"), request(spark, root),
                          initial=read_table(spark, root, "annual_permit_store")).annual


def refresh_stores(spark: SparkSession, root: str, store_dir: str, wanted: Request,
                   wage_rows: DataFrame | None = None, initial_wages: DataFrame | None = None,
                   initial_permits: DataFrame | None = None) -> tuple[incremental.EnsureResult, incremental.EnsureResult]:
    """Bring both annual stores of ``store_dir`` up to a request.

    What was done is added to its table ``refreshes``, and the keys that were missing to ``refresh_gaps``.
    """
    w = ensure_wages(spark, root, f"{store_dir}/wages", wanted, wage_rows=wage_rows, initial=initial_wages)
    p = ensure_permits(spark, root, f"{store_dir}/permits", wanted, initial=initial_permits)
    done = [(kind, r.rebuilt_metros, min(wanted.years), max(wanted.years), r.rows_written) for kind, r in (("wages", w), ("permits", p))]
    (spark.createDataFrame(done, "store string, metros bigint, first_year bigint, last_year bigint, rows_written bigint")
     .withColumn("refreshed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{store_dir}/refreshes"))
    gaps = [r.missing_keys.select(F.lit(kind).alias("store"), "Code", "Year") for kind, r in (("wages", w), ("permits", p))]
    (gaps[0].unionByName(gaps[1]).withColumn("refreshed_at", F.current_timestamp())
     .write.mode("append").parquet(f"{store_dir}/refresh_gaps"))
    return w, p


def publish(spark: SparkSession, mart_dir: str, batches: dict[str, DataFrame | None]) -> DataFrame:
    """Replace by key in the marts; an empty detail batch leaves its mart as it was.

    ``batches`` maps mart names to stored tables. Returns one row per mart: mart,
    action, deleted, inserted, rows.
    """
    marts.init_marts(spark, mart_dir)
    done = []
    for name, batch in batches.items():
        if name in marts.DETAIL_MARTS and (batch is None or batch.isEmpty()):
            done.append((name, "skipped", 0, 0, marts.read_mart(spark, mart_dir, name).count()))
        else:
            done.append((name, "replaced", *marts.replace_by_key(spark, mart_dir, name, batch)))
    return spark.createDataFrame(done, "mart string, action string, deleted bigint, inserted bigint, rows bigint")


def publish_fresh(spark: SparkSession, root: str, mart_dir: str) -> DataFrame:
    """Build both indices and both details from the raw files and publish them."""
    out = work_path(spark, "batches")
    quarters = written(wages.quarterly_wages(inputs.metros(spark, root), inputs.wage_rows(spark, root),
                                             inputs.ANALYSIS_YEARS, inputs.ALL_QUARTERS), f"{out}/quarters")
    months = written(permits.monthly_permits(inputs.metros(spark, root), inputs.permit_records(spark, root),
                                             inputs.ANALYSIS_YEARS), f"{out}/months")
    w = wages.annual_from_quarters(quarters, inputs.price_index(spark, root), inputs.TARGET_YEAR)
    p = permits.annual_from_months(months)
    return publish(spark, mart_dir, {
        "annual_metrics": written(indices.zoning_pressure(w, p), f"{out}/annual"),
        "cumulative_metrics": written(indices.structural_gap(w, p, inputs.BASE_YEAR), f"{out}/cumulative"),
        "wages_metrics": quarters, "permits_metrics": months})


@dataclass
class Refresh:
    """Requested slices of both stores, and the two metric tables that were published."""
    wages: DataFrame
    permits: DataFrame
    annual: DataFrame
    cumulative: DataFrame


def refresh_analysis(spark: SparkSession, root: str, wanted: Request, store_dir: str | None = None,
                     mart_dir: str | None = None) -> Refresh:
    """Bring both stores up to a request, compute both indices from them and publish the four marts.

    Other metros' rows in the stores and marts stay as they are.
    """
    out = work_path(spark, "refresh")
    w, p = refresh_stores(spark, root, store_dir or f"{out}/stores", wanted,
                          initial_wages=read_table(spark, root, "annual_wage_store"),
                          initial_permits=read_table(spark, root, "annual_permit_store"))
    annual = written(indices.zoning_pressure(w.annual, p.annual), f"{out}/annual")
    cumulative = written(indices.structural_gap(w.annual, p.annual, wanted.base_year), f"{out}/cumulative")
    publish(spark, mart_dir or f"{out}/marts", {"annual_metrics": annual, "cumulative_metrics": cumulative,
                                                "wages_metrics": w.detail, "permits_metrics": p.detail})
    return Refresh(w.annual, p.annual, annual, cumulative)


def analysis_refresh(spark: SparkSession, root: str, store_dir: str | None = None,
                     mart_dir: str | None = None) -> DataFrame:
    """Full run over all metros and years; returns the annual metrics."""
    return refresh_analysis(spark, root, request(spark, root), store_dir, mart_dir).annual


def chosen_analysis(spark: SparkSession, root: str, wanted: Request, store_dir: str | None = None,
                    mart_dir: str | None = None) -> DataFrame:
    """The analysis of chosen metros and years: one row per metro and year with both indices side by side."""
    done = refresh_analysis(spark, root, wanted, store_dir, mart_dir)
    keys = ["Code", "Year"]
    return (done.wages.join(done.permits.drop("Area"), keys)
            .join(done.annual.select(*keys, "Zoning_Pressure"), keys, "left")
            .join(done.cumulative.select(*keys, "Structural_Gap"), keys, "left")
            .select("Area", *keys, "Total_Wages", "Real_Total_Wages", "Change_Real_Wage", "Total_Permits", "Change_Permit",
                    "Zoning_Pressure", "Structural_Gap"))


def metro_scorecard(spark: SparkSession, root: str, mart_dir: str | None = None) -> DataFrame:
    """Publish the marts from the raw files, then rate each metro by SQL over them."""
    out = mart_dir or work_path(spark, "marts")
    publish_fresh(spark, root, out)
    marts.register_marts(spark, out)
    return spark.sql(METRO_SCORECARD)


@dataclass
class WarehouseReport:
    dimension: DataFrame
    counts: DataFrame
    shape_findings: DataFrame
    sample: DataFrame
    marts: DataFrame


def metro_csv_lines(metros: DataFrame) -> DataFrame:
    """The dimension rendered as its unquoted CSV text: line_no (header is 1), line."""
    body = numbered(metros, ["Code"], "_place").select(
        (F.col("_place") + 1).alias("line_no"),
        F.concat_ws(",", F.col("Code").cast("string"), "Area", "Title").alias("line"))
    header = metros.sparkSession.createDataFrame([(1, "Code,Area,Title")], "line_no long, line string")
    return header.unionByName(body)


def rebuild_warehouse(spark: SparkSession, root: str, out_dir: str | None = None) -> WarehouseReport:
    """Replace the dimension, run its checks (reported, never fatal), create missing marts."""
    out = out_dir or work_path(spark, "warehouse")
    dim = metro_dim.replace_dimension(inputs.metros(spark, root), f"{out}/dim_metro_full")
    return WarehouseReport(dim, written(quality.dim_row_count(dim), f"{out}/dimension_size"),
                           written(quality.csv_shape_findings(metro_csv_lines(dim)), f"{out}/csv_findings"),
                           written(metro_dim.sample(dim), f"{out}/dimension_sample"),
                           marts.init_marts(spark, f"{out}/marts"))


def warehouse_rebuild(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return rebuild_warehouse(spark, root, out_dir).dimension


def metro_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored dimension with the typed metro table, log its size and a sample, and return it."""
    dim = metro_dim.replace_dimension(inputs.metros(spark, root), work_path(spark, "dim_metro_full"))
    log.info("metro dimension: %d rows, such as %s", dim.count(), metro_dim.sample(dim).collect())
    return dim


def write_manifest(listing: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    """Replace the manifest table; return it and its row count."""
    manifest = written(cache_listing.raw_manifest(listing), f"{out_dir}/bls_raw_manifest")
    return manifest, manifest.count()


def raw_manifest(spark: SparkSession, root: str) -> DataFrame:
    manifest, _ = write_manifest(read_table(spark, root, "cache_files"), work_path(spark, "manifest"))
    return manifest


def build_lake(spark: SparkSession, root: str, lake_dir: str | None = None,
               force: bool = False) -> DataFrame:
    """Plan, record and write the lake; returns the per-file plan with actions."""
    out = lake_dir or work_path(spark, "lake")
    rows = inputs.wage_rows(spark, root)
    listing = read_table(spark, root, "cache_files").select("path")
    if stores.exists(spark, out):
        own = cache_listing.list_files(spark, out).select(F.concat(F.lit("lake/"), "path").alias("path"))
        listing = listing.unionByName(own)
    plan = written(lake.lake_plan(rows, listing, force), f"{out}_manifest")
    lake.write_lake(lake.lake_rows(rows, listing, force), out)
    return plan


def lake_wage_series(spark: SparkSession, root: str, lake_dir: str | None = None) -> DataFrame:
    """Annual wages read from a new wage lake, in which revised files have replaced their partitions.

    ``revised_quarters`` counts the quarters of a year that came from revised files.
    Revised files that lack columns are listed in the table ``<lake>_unusable``.
    """
    out = lake_dir or work_path(spark, "revised_lake")
    revised = read_table(spark, root, "wage_csv_files")
    written(wage_csv.unusable_files(revised), f"{out}_unusable")
    lake.write_load(lake.lake_rows(inputs.wage_rows(spark, root), None, force=True), out)
    lake.write_load(lake.revised_rows(written(wage_csv.wage_csv_lines(revised), f"{out}_revised")), out)
    keys = ["Code", "Year", "Quarter"]
    detail = written(metro_quarters(inputs.metros(spark, root), inputs.ANALYSIS_YEARS, inputs.ALL_QUARTERS)
                     .join(lake.lake_quarters(spark, out), keys, "left"), f"{out}_quarters")
    counts = detail.groupBy("Code", "Year").agg(F.count_if("revised").alias("revised_quarters"))
    return wages.annual_from_quarters(detail, inputs.price_index(spark, root), inputs.TARGET_YEAR).join(
        counts, ["Code", "Year"]).select("Area", "Code", "Year", "Total_Wages", "Real_Total_Wages", "Change_Real_Wage",
                                         "revised_quarters")


def wage_lake_build(spark: SparkSession, root: str) -> DataFrame:
    return build_lake(spark, root)


def lake_write(spark: SparkSession, root: str) -> DataFrame:
    """Write missing lake partitions and return (written, skipped)."""
    return lake.counts(build_lake(spark, root))
