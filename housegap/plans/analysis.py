"""The analysis jobs: wage and permit series, the zoning-pressure index and the
structural gap, computed from the raw wage lines and permit reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from housegap.functions.codes import area_code
from housegap.operators import housing_types, indices, permits, revisions, sectors, wages
from housegap.plans import inputs
from housegap.session import work_path
from housegap.sources import marts, permit_months, stores, wage_csv, workbooks
from housegap.sources.tables import read_table, written


def wage_series(spark: SparkSession, root: str) -> wages.WageSeries:
    return wages.annual_wage_series(inputs.metros(spark, root), inputs.wage_rows(spark, root),
                                    inputs.price_index(spark, root), inputs.ANALYSIS_YEARS,
                                    inputs.ALL_QUARTERS, inputs.TARGET_YEAR)


def permit_series(spark: SparkSession, root: str) -> permits.PermitSeries:
    return permits.annual_permit_series(inputs.metros(spark, root),
                                        inputs.permit_records(spark, root), inputs.ANALYSIS_YEARS)


def quarterly_wages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Metro-quarter wage totals for every metro, 2014-2024, all quarters.

    Written to ``out_dir`` with two reports: ``empty_quarters`` lists those without a wage,
    and ``missing_quarters`` those of them whose file has no metro-total row at all, or is absent.
    """
    out = out_dir or work_path(spark, "wage_series")
    detail = written(wages.reported_quarters(inputs.metros(spark, root), inputs.wage_rows(spark, root),
                                             inputs.ANALYSIS_YEARS, inputs.ALL_QUARTERS), f"{out}/quarters")
    written(wages.empty_quarters(detail), f"{out}/empty_quarters")
    written(wages.empty_quarters(detail.filter("NOT reported")), f"{out}/missing_quarters")
    return detail.drop("reported")


def monthly_permits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Metro-month permit totals for every metro, 2014-2024.

    Written to ``out_dir`` with the table ``missing_months``, which lists those without any record.
    A month whose total was suppressed has a record and isn't listed.
    """
    out = out_dir or work_path(spark, "permit_series")
    detail = written(permits.reported_months(inputs.metros(spark, root), inputs.permit_records(spark, root),
                                             inputs.ANALYSIS_YEARS), f"{out}/months")
    written(detail.filter("NOT reported").select("Code", "Area", "Year", "Month"), f"{out}/missing_months")
    return detail.drop("reported")


def annual_wage_series(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Annual real wages with year-over-year growth per metro, 2014-2024, beside their written detail."""
    return wages.annual_from_quarters(quarterly_wages(spark, root, out_dir), inputs.price_index(spark, root),
                                      inputs.TARGET_YEAR)


def annual_permit_series(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Annual permits from both report eras with growth per metro, 2014-2024, beside their written detail."""
    return permits.annual_from_months(monthly_permits(spark, root, out_dir))


def wage_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Each metro-quarter's wage total against the sum of its ownership totals, 2014-2024."""
    return sectors.wage_total_check(wage_series(spark, root).detail, inputs.wage_rows(spark, root))


def industry_wage_growth(spark: SparkSession, root: str) -> DataFrame:
    """Percentage points of real wage growth that each industry sector added, 2015-2024."""
    annual = written(wage_series(spark, root).annual, f"{work_path(spark, 'industries')}/annual")
    return sectors.industry_wage_growth(inputs.metros(spark, root), inputs.wage_rows(spark, root), annual,
                                        inputs.price_index(spark, root), inputs.ANALYSIS_YEARS, inputs.TARGET_YEAR)


def housing_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Permitted units by building size per metro and year, 2014-2024."""
    reports = read_table(spark, root, "permit_report_files").select("path", "content")
    grid = read_table(spark, root, "permit_sheet_rows").select("path", "row_no", "cells")
    records = permit_months.text_month_records(reports, units=True).unionByName(permit_months.sheet_month_records(grid, units=True))
    return housing_types.housing_type_mix(inputs.metros(spark, root), records, inputs.ANALYSIS_YEARS)


def coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Wage quarters and permit months behind each metro-year, which tell real zeros from gaps."""
    return revisions.coverage(wage_series(spark, root).detail, permit_series(spark, root).detail)


def store_drift_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored against freshly built annual totals: stale keys that a refresh would never notice."""
    held = {kind: stores.current_values(read_table(spark, root, table), kind)
            for kind, table in (("wages", "annual_wage_store"), ("permits", "annual_permit_store"))}
    return (revisions.store_drift(held["wages"], wage_series(spark, root).annual, "wages", "Total_Wages")
            .unionByName(revisions.store_drift(held["permits"], permit_series(spark, root).annual, "permits",
                                               "Total_Permits")))


def revision_impact(spark: SparkSession, root: str) -> DataFrame:
    """Totals and zoning pressure per metro-year before and after revised wage files and workbooks."""
    out = work_path(spark, "revisions")
    quarters, months = quarterly_wages(spark, root, out), monthly_permits(spark, root, out)
    lines = wage_csv.wage_csv_lines(read_table(spark, root, "wage_csv_files"))
    grid = written(workbooks.read_workbooks(read_table(spark, root, "permit_workbooks")), f"{out}/cells")
    records = permit_months.sheet_month_records(grid.filter("problem IS NULL"))
    # Wage files are named by the area code, which several metro codes may share.
    new_quarters = revisions.apply_revisions(quarters.withColumn("area_code", area_code("Code")), revisions.revised_quarters(lines),
                                             ["area_code", "Year", "Quarter"], "Total_Wages").drop("area_code")
    new_months = revisions.apply_revisions(months, permits.first_record_per_month(records),
                                           ["Code", "Year", "Month"], "Total_Permits")

    def metrics(by_quarter: DataFrame, by_month: DataFrame) -> DataFrame:
        annual = wages.annual_from_quarters(by_quarter, inputs.price_index(spark, root), inputs.TARGET_YEAR)
        return indices.zoning_pressure(annual, permits.annual_from_months(by_month))
    return revisions.impact(metrics(quarters, months), metrics(new_quarters, new_months))


def annual_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Annual metrics (not written): both series joined, with the three indices."""
    return indices.zoning_pressure(wage_series(spark, root).annual,
                                   permit_series(spark, root).annual)


def zoning_pressure(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Flagship: the annual zoning-pressure index, written as the annual_metrics mart.

    The mart is written under ``out_dir`` (a fresh folder below the shared
    work folder by default) and the result is read back from it, so later
    reads never recompute the parse of the raw files.
    """
    out = out_dir or work_path(spark, "marts")
    return marts.write_mart(spark, annual_metrics(spark, root), out, "annual_metrics")


def cumulative_metrics(spark: SparkSession, root: str, base_year: int = inputs.BASE_YEAR) -> DataFrame:
    """Structural gap rows (not written) for the base year."""
    return indices.structural_gap(wage_series(spark, root).annual,
                                  permit_series(spark, root).annual, base_year)


def structural_gap(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cumulative wage over permit index from base year 2015, written as cumulative_metrics."""
    out = out_dir or work_path(spark, "marts")
    return marts.write_mart(spark, cumulative_metrics(spark, root), out, "cumulative_metrics")
