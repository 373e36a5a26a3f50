"""One normalised table of monthly permit records from both report eras.

Months up to 2019-10 come from the fixed-width reports, later months from the
workbook grids. A record is (Year, Month, CBSA, Name, Total) plus its origin
(group, path, ordinal) so that "the first record of a metro in a month" keeps
file order. Months whose normalised file already exists in the cache listing
are flagged ``converted``; ``write_month_files`` skips them unless forced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housegap.sources import permit_sheets, permit_text
from housegap.sources.cache_listing import list_files
from housegap.sources.stores import exists
from housegap.sources.tables import written

# Last month published as a fixed-width report; later months are workbooks.
LAST_TEXT_MONTH = (2019, 10)
# Normalised month files in the cache listing: bps/csv/<group>/CBSA_<yyyy>_<mm>.csv
CONVERTED_PATTERN = r"^bps/csv/([^/]+)/CBSA_(\d{4})_(\d{2})\.csv$"
# Files of months in the output folder.
HELD_PATTERN = r"^group=([^/]*)/Year=(\d+)/Month=(\d+)/[^/]+\.csv$"
# Normalised month file names when read back.
MONTH_FILE_PATTERN = r"CBSA_(\d{4})_(\d{2})\.csv$"
MONTH_FILE_SCHEMA = ("CBSA string, Name string, Total string, path string, ord string, "
                     "group string, Year int, Month int")
NORMALIZED_COLUMNS = ("Year", "Month", "CBSA", "Name", "Total")
# Units by building size: name in the reports and the column of the workbooks.
UNIT_COLUMNS = {"Unit1": "1 Unit", "Unit2": "2 Units", "Unit3_4": "3 and 4 Units", "Unit5p": "5 Units or More"}


def _month_key(year, month):
    return year * 100 + month


def _group(path_col="path"):
    return F.element_at(F.split(F.col(path_col), "/"), -2)


def text_month_records(report_files: DataFrame, units: bool = False) -> DataFrame:
    """Typed text-era records as normalised rows with origin columns."""
    return typed_month_records(permit_text.typed_records(permit_text.text_records(report_files)), units)


def typed_month_records(typed: DataFrame, units: bool = False) -> DataFrame:
    """Typed report records as normalised rows with origin columns, if asked for with units by building size."""
    y = F.regexp_extract("path", permit_text.TEXT_FILE_PATTERN, 1).try_cast("long")
    m = F.regexp_extract("path", permit_text.TEXT_FILE_PATTERN, 2).try_cast("long")
    return (typed.select(
        y.alias("Year"), m.alias("Month"), F.col("CBSA").try_cast("long").alias("CBSA"),
        "Name", "Total", _group().alias("group"), "path", F.col("line_no").alias("ord"),
        *(UNIT_COLUMNS if units else ()))
        .filter(_month_key(F.col("Year"), F.col("Month"))
                <= _month_key(*LAST_TEXT_MONTH)))


def sheet_month_records(grid: DataFrame, units: bool = False) -> DataFrame:
    """Workbook records as normalised rows with origin columns, if asked for with units by building size."""
    rec = permit_sheets.sheet_records(grid, UNIT_COLUMNS if units else None)
    y = F.regexp_extract("path", permit_sheets.SHEET_FILE_PATTERN, 1).try_cast("long")
    m = F.regexp_extract("path", permit_sheets.SHEET_FILE_PATTERN, 2).try_cast("long")
    return (rec.select(y.alias("Year"), m.alias("Month"), "CBSA", "Name", "Total",
                       _group().alias("group"), "path", F.col("row_no").alias("ord"),
                       *(UNIT_COLUMNS if units else ()))
            .filter(_month_key(F.col("Year"), F.col("Month"))
                    > _month_key(*LAST_TEXT_MONTH)))


def converted_months(cache_files: DataFrame) -> DataFrame:
    """(group, Year, Month) of normalised month files already in the cache listing."""
    p = F.col("path")
    return (cache_files.filter(p.rlike(CONVERTED_PATTERN))
            .select(F.regexp_extract(p, CONVERTED_PATTERN, 1).alias("group"),
                    F.regexp_extract(p, CONVERTED_PATTERN, 2).cast("long").alias("Year"),
                    F.regexp_extract(p, CONVERTED_PATTERN, 3).cast("long").alias("Month"))
            .distinct())


def month_records(report_files: DataFrame, grid: DataFrame,
                  cache_files: DataFrame | None = None) -> DataFrame:
    """All normalised records with origin and the ``converted`` flag.

    Columns: Year, Month, CBSA, Name, Total, converted, group, path, ord.
    """
    return flag_converted(text_month_records(report_files).unionByName(sheet_month_records(grid)), cache_files)


def flag_converted(recs: DataFrame, cache_files: DataFrame | None) -> DataFrame:
    """Add whether the record's month has a normalised file in the listing."""
    if cache_files is None:
        return recs.withColumn("converted", F.lit(False))
    done = converted_months(cache_files).withColumn("converted", F.lit(True))
    return (recs.join(done, ["group", "Year", "Month"], "left")
            .withColumn("converted", F.coalesce("converted", F.lit(False))))


def normalize(report_files: DataFrame, grid: DataFrame, cache_files: DataFrame, out_dir: str,
              force: bool = False) -> DataFrame:
    """The normalised month table: Year, Month, CBSA, Name, Total, converted.

    Leaves these tables in ``out_dir``: ``months`` (one file per month and group, converted
    months skipped unless forced), ``rejects`` (invalid report records with the reason) and
    ``failed_files`` (workbooks that lack required columns and so give no records).
    """
    parsed = written(permit_text.text_records(report_files), f"{out_dir}/report_records")
    written(permit_text.rejected_records(parsed).select("path", "line_no", "reason"), f"{out_dir}/rejects")
    written(permit_sheets.missing_required(grid), f"{out_dir}/failed_files")
    both = typed_month_records(permit_text.typed_records(parsed)).unionByName(sheet_month_records(grid))
    records = written(flag_converted(both, cache_files), f"{out_dir}/records")
    write_month_files(records, f"{out_dir}/months", force)
    return records.select(*NORMALIZED_COLUMNS, "converted")


def write_month_files(records: DataFrame, out_dir: str, force: bool = False) -> DataFrame:
    """Write one normalised CSV folder per (group, Year, Month); skip converted months.

    ``records`` is the output of ``month_records``. Months that are flagged converted
    or that ``out_dir`` holds already are skipped unless ``force``. Each month lands in
    ``<out_dir>/group=<g>/Year=<y>/Month=<m>/`` with a header; dynamic
    partition overwrite replaces only the months written. Returns the months
    written (group, Year, Month, rows).
    """
    months = ["group", "Year", "Month"]
    todo = records if force else records.filter(~F.col("converted"))
    if not force and exists(records.sparkSession, out_dir):
        held = list_files(records.sparkSession, out_dir).select(
            *[F.regexp_extract("path", HELD_PATTERN, i + 1).cast(records.schema[c].dataType).alias(c) for i, c in enumerate(months)])
        todo = todo.join(held.distinct(), months, "left_anti")
    (todo.select("group", "Year", "Month", "CBSA", "Name", "Total", "path", "ord")
     .hint("rebalance", "group", "Year", "Month")
     .sortWithinPartitions("path", "ord")
     .write.mode("overwrite").option("header", "true")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("group", "Year", "Month").csv(out_dir))
    return todo.groupBy("group", "Year", "Month").agg(F.count(F.lit(1)).alias("rows"))


def scan_month_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read normalised month files back; keep rows whose CBSA is an integer.

    Text that lands in the CBSA column (footers, notes) is dropped rather than
    turning the column into strings. A file whose header lacks a column fails
    the read with its name.
    """
    raw = (spark.read.option("header", "true").option("enforceSchema", "false")
           .schema(MONTH_FILE_SCHEMA).csv(out_dir))
    return (raw.select(F.col("Year").cast("long").alias("Year"),
                       F.col("Month").cast("long").alias("Month"),
                       F.trim(F.col("CBSA").cast("string")).try_cast("long").alias("CBSA"),
                       F.col("Name").cast("string").alias("Name"),
                       F.trim(F.col("Total").cast("string")).try_cast("long").alias("Total"),
                       F.col("path"), F.col("ord").cast("long").alias("ord"))
            .filter(F.col("CBSA").isNotNull()))
