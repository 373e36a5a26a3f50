"""Monthly permit workbooks (from 2019-11) as headerless grids.

A workbook's first sheet is a grid: one row per (path, row_no) with its cells
as an array of strings. The header row is found per path, column names are
derived from it, and body rows are read by those names. All per-row work uses
Spark's array functions; the only shuffle is the small per-path header
aggregate, which AQE broadcasts at run time when it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from housegap.functions.codes import WS

# Header cells that mark the header row (whole cell, trimmed, any case).
HEADER_MARKERS = ("CSA", "CBSA")
# Header row assumed when no row holds a marker.
FALLBACK_HEADER_ROW = 6
# Columns a workbook must have after naming.
REQUIRED_SHEET_COLUMNS = ("CBSA", "Name", "Total")
# Workbook file names: cbsamonthly_ + year + month.
SHEET_FILE_PATTERN = r"cbsamonthly_(\d{4})(\d{2})\.xls$"

GRID_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def _strip(c):
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def _is_marker(c):
    return F.upper(_strip(c)).isin(*HEADER_MARKERS)


def header_rows(grid: DataFrame) -> DataFrame:
    """Per path, the header row and its cells: least row_no with a marker cell, else row 6.

    Only rows that can be headers are aggregated. Paths with neither are left out.
    """
    marked = F.when(F.exists("cells", _is_marker), F.col("row_no").cast("long"))
    sixth = F.col("row_no") == FALLBACK_HEADER_ROW
    found = (grid.filter(marked.isNotNull() | sixth).groupBy("path")
             .agg(F.min(marked).alias("row"), F.min_by("cells", marked).alias("cells"),
                  F.max(F.when(sixth, F.col("cells"))).alias("sixth")))
    return found.select("path", F.coalesce("row", F.lit(FALLBACK_HEADER_ROW).cast("long")).alias("header_row_no"),
                        F.when(F.col("row").isNull(), F.col("sixth")).otherwise(F.col("cells")).alias("cells"))


def header_locate(grid: DataFrame) -> DataFrame:
    """Rows below each path's header: path, header_row_no, row_no, cells."""
    header = F.coalesce("header_row_no", F.lit(FALLBACK_HEADER_ROW).cast("long"))
    return (grid.join(header_rows(grid).select("path", "header_row_no"), "path", "left")
            .filter(F.col("row_no") > header)
            .select("path", header.alias("header_row_no"), F.col("row_no").cast("long").alias("row_no"), "cells"))


def _unique_names(cells):
    """Header cells to names: trimmed, blank as 'nan', repeats suffixed by occurrence."""
    base = F.transform(cells, lambda c: F.when(c.isNull() | (_strip(c) == ""), F.lit("nan"))
                       .otherwise(_strip(c)))

    def name(b, i):
        k = F.size(F.filter(F.slice(base, 1, i + 1), lambda y: y == b))
        return (F.when(k == 1, b)
                .when(k == 2, F.concat(b, F.lit("_year_to_date")))
                .otherwise(F.concat(b, F.lit("_year_to_date_"), (k - 1).cast("string"))))
    return F.transform(base, name)


def header_names(grid: DataFrame) -> DataFrame:
    """Per path with a header row present: path, header_row_no, names (array)."""
    return header_rows(grid).select("path", "header_row_no", _unique_names(F.col("cells")).alias("names"))


def column_names(grid: DataFrame) -> DataFrame:
    """One row per header cell: path, position (0-based), name."""
    return (header_names(grid)
            .select("path", F.posexplode("names").alias("position", "name"))
            .select("path", F.col("position").cast("long").alias("position"), "name"))


def missing_required(grid: DataFrame) -> DataFrame:
    """Paths whose header lacks a required column: path, missing (in required order)."""
    paths = grid.select("path").distinct()
    named = header_names(grid).select("path", "names")
    req = F.array(*[F.lit(c) for c in REQUIRED_SHEET_COLUMNS])
    return (paths.join(named, "path", "left")
            .select("path", F.filter(req, lambda r: ~F.coalesce(F.array_contains(
                F.coalesce(F.col("names"), F.array().cast("array<string>")), r), F.lit(False)))
                .alias("missing"))
            .filter(F.size("missing") > 0))


def sheet_records(grid: DataFrame, more: dict[str, str] | None = None) -> DataFrame:
    """Body rows of workbooks with all required columns, read by name.

    Returns path, row_no, CBSA (long), Name, Total (long or NULL), and the numbers in
    ``more``, which maps names of further columns to sheet columns. Rows whose
    trimmed CBSA cell is not an integer (footers, notes) are skipped.
    """
    named, more = header_names(grid), more or {}
    pos = {c: F.array_position("names", c) for c in (*REQUIRED_SHEET_COLUMNS, *more.values())}
    named = named.select("path", "header_row_no",
                         *[p.alias(f"pos_{c}") for c, p in pos.items()])
    named = named.filter(" AND ".join(f"pos_{c} > 0" for c in REQUIRED_SHEET_COLUMNS))
    body = grid.join(named, "path").filter(F.col("row_no") > F.col("header_row_no"))

    def cell(c):
        return F.get("cells", F.col(f"`pos_{c}`").cast("int") - 1)
    code = _strip(cell("CBSA")).try_cast("long")
    return (body.select("path", F.col("row_no").cast("long").alias("row_no"),
                        code.alias("CBSA"), cell("Name").alias("Name"),
                        _strip(cell("Total")).try_cast("long").alias("Total"),
                        *[_strip(cell(c)).try_cast("long").alias(n) for n, c in more.items()])
            .filter(F.col("CBSA").isNotNull()))
