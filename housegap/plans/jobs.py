"""Jobs over one data folder for the ingestion steps, lookups, store views,
reports and checks. Each takes (spark, root) and returns a DataFrame; the
analysis and warehouse jobs live in ``analysis`` and ``warehouse``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housegap.operators import grid, indices, permits, quality, reports, wages
from housegap.operators.incremental import rebuild_scope as _rebuild_scope
from housegap.plans import analysis, inputs, warehouse
from housegap.session import work_path
from housegap.sources import (cache_listing, metro_dim, permit_months, permit_sheets, permit_text, stores,
                              wage_csv, wage_files, workbooks)
from housegap.sources.tables import read_table, table_path, written


# ---- wage files ---------------------------------------------------------------

def wage_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """All well-named wage file lines, typed, with keys from the file name."""
    return wage_files.wage_csv_scan(inputs.wage_rows(spark, root))


def first_row_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Per wage file (any name), its first level-40 row and the candidate count."""
    return wage_files.first_metro_total(inputs.wage_rows(spark, root))


def annual_wage_totals(spark: SparkSession, root: str) -> DataFrame:
    return wages.annual_wage_totals(analysis.wage_series(spark, root).detail)


def wage_csv_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Lines of all downloaded wage CSV files; ``unusable_files`` in ``out_dir`` names those that lack columns."""
    files = read_table(spark, root, "wage_csv_files")
    written(wage_csv.unusable_files(files), f"{out_dir or work_path(spark, 'wage_csv')}/unusable_files")
    return wage_csv.wage_csv_lines(files)


def quarter_months(spark: SparkSession, root: str) -> DataFrame:
    """Each wage file's quarter expanded to its three months (two-digit text)."""
    files = (inputs.wage_rows(spark, root).filter(F.col("file_name").rlike(wage_files.WAGE_FILE_PATTERN))
             .select("file_name").distinct())
    k = wage_files.file_keys()
    fq = files.select(k["area_code"].alias("area_code"), k["Code"].alias("Code"),
                      k["file_year"].alias("Year"), k["file_quarter"].alias("Quarter"))
    return reports.quarter_months(fq)


# ---- permit reports -----------------------------------------------------------

def _reports(spark, root):
    return read_table(spark, root, "permit_report_files").select("path", "content")


def _grid(spark, root):
    return read_table(spark, root, "permit_sheet_rows").select("path", "row_no", "cells")


def permit_text_records(spark: SparkSession, root: str) -> DataFrame:
    return permit_text.text_records(_reports(spark, root))


def permit_text_typed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Valid report records, typed; the invalid ones go to the table ``rejects`` in ``out_dir``."""
    out = out_dir or work_path(spark, "permit_text")
    records = written(permit_text.text_records(_reports(spark, root)), f"{out}/records")
    written(permit_text.rejected_records(records).select("path", "line_no", "reason"), f"{out}/rejects")
    return permit_text.typed_records(records)


def permit_text_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the invalid records as a quarantine table and return it: path, line_no, reason."""
    rejects = permit_text.rejected_records(permit_text.text_records(_reports(spark, root)))
    return written(rejects.select("path", "line_no", "reason"), work_path(spark, "permit_text_rejects"))


def workbook_cells(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """First sheets of all workbooks (path, row_no, cells); ``unreadable_files`` in ``out_dir`` names the others."""
    out = out_dir or work_path(spark, "workbooks")
    rows = written(workbooks.read_workbooks(read_table(spark, root, "permit_workbooks")), f"{out}/rows")
    written(rows.filter("problem IS NOT NULL").select("path", "problem"), f"{out}/unreadable_files")
    return rows.filter("problem IS NULL").select("path", "row_no", "cells")


def sheet_header_locate(spark: SparkSession, root: str) -> DataFrame:
    return permit_sheets.header_locate(_grid(spark, root))


def sheet_column_names(spark: SparkSession, root: str) -> DataFrame:
    return permit_sheets.column_names(_grid(spark, root))


def required_columns(spark: SparkSession, root: str) -> DataFrame:
    return permit_sheets.missing_required(_grid(spark, root))


def permit_month_normalize(spark: SparkSession, root: str, out_dir: str | None = None,
                           force: bool = False) -> DataFrame:
    """The normalised month table, months already converted flagged; month files and reports go to ``out_dir``."""
    return permit_months.normalize(_reports(spark, root), _grid(spark, root),
                                   read_table(spark, root, "cache_files").select("path"),
                                   out_dir or work_path(spark, "permit_months"), force)


def permit_month_files(spark: SparkSession, root: str, out_dir: str, force: bool = False) -> DataFrame:
    """Write the normalised month files (skipping converted months unless forced)."""
    recs = inputs.permit_records(spark, root, with_cache=True)
    return permit_months.write_month_files(recs, out_dir, force)


def permit_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Write every month's normalised file, then scan them back as one table."""
    out = work_path(spark, "permit_csv")
    permit_month_files(spark, root, out, force=True)
    return permit_months.scan_month_files(spark, out).select(*permit_months.NORMALIZED_COLUMNS)


def missing_wage_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Metro-quarters of 2014-2024 without a metro-level wage row, which later count as no wages."""
    return wages.missing_quarters(inputs.metros(spark, root), inputs.wage_rows(spark, root),
                                  inputs.ANALYSIS_YEARS, inputs.ALL_QUARTERS)


def annual_permit_totals(spark: SparkSession, root: str) -> DataFrame:
    return permits.annual_permit_totals(analysis.permit_series(spark, root).detail)


def missing_permit_months(spark: SparkSession, root: str) -> DataFrame:
    return permits.missing_months(inputs.metros(spark, root), inputs.permit_records(spark, root),
                                  inputs.ANALYSIS_YEARS)


# ---- metro dimension lookups ----------------------------------------------------

def area_code_convert(spark: SparkSession, root: str) -> DataFrame:
    return reports.area_code_convert(inputs.metros(spark, root))


def metro_label(spark: SparkSession, root: str) -> DataFrame:
    return reports.metro_labels(inputs.metros(spark, root))


def metros_by_state(spark: SparkSession, root: str) -> DataFrame:
    """First 8 metros of the most common single state, by name."""
    return reports.metros_by_state(inputs.metros(spark, root), None, 8)


def period_grid(spark: SparkSession, root: str) -> DataFrame:
    """Expected metro x year x month keys for quarters 1, 2 and 4 of 2014-2024."""
    return grid.period_grid(inputs.metros(spark, root), inputs.ANALYSIS_YEARS, (1, 2, 4))


def csv_shape_check(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the metro CSV (rendered from the dimension) without three fields."""
    return quality.csv_shape_findings(warehouse.metro_csv_lines(inputs.metros(spark, root)))


def dim_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Size of the metro dimension; a sample of five rows is printed."""
    metro_dim.sample(inputs.metros(spark, root)).show(truncate=False)
    return quality.dim_row_count(inputs.metros(spark, root))


def wage_fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    return cache_listing.wage_fetch_plan(inputs.metros(spark, root),
                                         read_table(spark, root, "cache_files").select("path"),
                                         inputs.ANALYSIS_YEARS, inputs.ALL_QUARTERS)


def permit_fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    months = cache_listing.month_span(spark, (2014, 1), (2025, 6))
    return cache_listing.permit_fetch_plan(months, read_table(spark, root, "cache_files").select("path"))


def manifest_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten manifest entries of 2019, by cbsa_code, quarter, src_csv."""
    m = cache_listing.raw_manifest(read_table(spark, root, "cache_files"))
    return (m.filter(F.col("year") == 2019).orderBy("cbsa_code", "quarter", "src_csv").limit(10))


# ---- store views ---------------------------------------------------------------

def _wage_store(spark, root):
    return read_table(spark, root, "annual_wage_store")


def _permit_store(spark, root):
    return read_table(spark, root, "annual_permit_store")


def derived_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every stored wage row with the declared schema (empty typed table if absent)."""
    return stores.derived_scan(spark, table_path(root, "annual_wage_store"), "wages")


def current_wages(spark: SparkSession, root: str) -> DataFrame:
    return stores.current_values(_wage_store(spark, root), "wages")


def current_permits(spark: SparkSession, root: str) -> DataFrame:
    return stores.current_values(_permit_store(spark, root), "permits")


def real_wages(spark: SparkSession, root: str) -> DataFrame:
    """Stored annual wages restated in 2024 prices from the price index."""
    cur = current_wages(spark, root).select("Area", "Code", "Year", "Total_Wages")
    return wages.real_wages(cur, inputs.price_index(spark, root), inputs.TARGET_YEAR).select(
        "Area", "Code", "Year", "Total_Wages", "Real_Total_Wages")


def wage_growth(spark: SparkSession, root: str) -> DataFrame:
    cur = current_wages(spark, root).select("Area", "Code", "Year", "Real_Total_Wages")
    return wages.wage_growth(cur)


def permit_growth(spark: SparkSession, root: str) -> DataFrame:
    cur = current_permits(spark, root).select("Area", "Code", "Year", "Total_Permits")
    return permits.permit_growth(cur)


def annual_join(spark: SparkSession, root: str) -> DataFrame:
    """Current stores joined on (Area, Code, Year); written_at suffixed by side."""
    w = stores.current_rows(_wage_store(spark, root), "wages")
    p = stores.current_rows(_permit_store(spark, root), "permits")
    return indices.annual_join(w, p).select(
        "Area", "Code", "Year", "Total_Wages", "Real_Total_Wages", "Change_Real_Wage",
        "written_at_wage", "Total_Permits", "Change_Permit", "written_at_permit")


def cumulative_join(spark: SparkSession, root: str) -> DataFrame:
    """Current stores joined on (Code, Year) with base year 2018 attached."""
    return indices.cumulative_join(current_wages(spark, root), current_permits(spark, root), 2018)


def base_year_rows(spark: SparkSession, root: str) -> DataFrame:
    return indices.base_year_rows(current_wages(spark, root), current_permits(spark, root), 2016)


def index_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Wage_Index, Permit_Index and Zoning_Pressure from the stored changes."""
    w = current_wages(spark, root).select("Code", "Year", "Change_Real_Wage")
    p = current_permits(spark, root).select("Code", "Year", "Change_Permit")
    return (indices.with_indices(w.join(p, ["Code", "Year"]))
            .select("Code", "Year", "Wage_Index", "Permit_Index", "Zoning_Pressure"))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return (quality.duplicate_keys(_wage_store(spark, root), "wages")
            .unionByName(quality.duplicate_keys(_permit_store(spark, root), "permits")))


def panel_completeness(spark: SparkSession, root: str) -> DataFrame:
    m = inputs.metros(spark, root)
    return (quality.panel_completeness(m, _wage_store(spark, root), "wages", inputs.ANALYSIS_YEARS)
            .unionByName(quality.panel_completeness(m, _permit_store(spark, root), "permits",
                                                    inputs.ANALYSIS_YEARS)))


def missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Expected (Code, Year) keys absent from the permit store."""
    return quality.missing_store_keys(inputs.metros(spark, root), _permit_store(spark, root),
                                      inputs.ANALYSIS_YEARS)


def rebuild_scope(spark: SparkSession, root: str) -> DataFrame:
    """Metros lacking some requested year in the wage store."""
    return _rebuild_scope(inputs.metros(spark, root), _wage_store(spark, root), inputs.ANALYSIS_YEARS)


def base_year_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.base_year_counts(inputs.metros(spark, root), _wage_store(spark, root), 2016)


# ---- reports over the indices ------------------------------------------------------

def zero_permit_years(spark: SparkSession, root: str) -> DataFrame:
    return reports.zero_permit_years(analysis.annual_metrics(spark, root))


def top_pressure_metros(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_pressure_metros(analysis.annual_metrics(spark, root), 5)


def approx_pressure_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_pressure_quantiles(analysis.annual_metrics(spark, root))


def pressure_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reports.pressure_pivot(analysis.annual_metrics(spark, root))


def pressure_preview(spark: SparkSession, root: str) -> DataFrame:
    return reports.pressure_preview(analysis.annual_metrics(spark, root), 10)


def gap_pivot(spark: SparkSession, root: str) -> DataFrame:
    years = [y for y in inputs.ANALYSIS_YEARS if y >= inputs.BASE_YEAR]
    return reports.gap_pivot(analysis.cumulative_metrics(spark, root), years)
