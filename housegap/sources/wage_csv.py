"""Downloaded wage CSV files (one row per file: path, content) as one typed table.

The column order differs from file to file, so each file's own header says where a
value stands. A file is split into lines and fields inside its row. Stored together, many
files can make up a single part of their table, so they are dealt out over the tasks first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housegap.sources.wage_files import REQUIRED_WAGE_COLUMNS, WAGE_FILE_PATTERN, file_keys

# A field (quoted, with doubled quotes inside, or bare) and the comma behind it.
FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
NUMBERS = ("own_code", "agglvl_code", "total_qtrly_wages")
TEXTS = ("industry_code", "industry_title")


def _fields(line: Column) -> Column:
    def bare(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"') & field.endswith('"') & (F.length(field) > 1), inner).otherwise(field)
    return F.transform(F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD), F.lit(1)), bare)


def _split(files: DataFrame) -> DataFrame:
    """Well-named files with their ``lines`` (blank ones left out), ``header`` and ``missing`` columns."""
    text = F.regexp_replace(F.make_valid_utf8(F.col("content").cast("string")), "^\ufeff", "")
    lines = F.filter(F.split(text, "\r?\n"), lambda line: F.trim(line) != "")
    return (files.withColumn("file_name", F.substring_index("path", "/", -1))
            .filter(F.col("file_name").rlike(WAGE_FILE_PATTERN)).repartition("path")
            .select("path", "file_name", lines.alias("lines"))
            .withColumn("header", F.transform(_fields(F.coalesce(F.get("lines", F.lit(0)), F.lit(""))), F.trim))
            .withColumn("missing", F.array_except(F.array(*map(F.lit, REQUIRED_WAGE_COLUMNS)), "header")))


def unusable_files(files: DataFrame) -> DataFrame:
    """Wage files that lack required columns, empty ones included: path, missing."""
    return _split(files).filter(F.size("missing") > 0).select("path", "missing")


def wage_csv_lines(files: DataFrame) -> DataFrame:
    """Every data line of the usable files, typed; an empty field is null."""
    keys = file_keys()
    lines = (_split(files).filter(F.size("missing") == 0)
             .select("path", "file_name", "header",
                     F.posexplode(F.slice("lines", F.lit(2), F.size("lines"))).alias("at", "line"))
             .withColumn("fields", _fields(F.col("line"))))

    def value(name: str) -> Column:
        place = F.array_position("header", name).cast("int")
        return F.nullif(F.get("fields", place - 1), F.lit(""))
    number = {n: F.trim(value(n)).try_cast("long").alias(n) for n in NUMBERS}
    text = {n: value(n).alias(n) for n in TEXTS}
    return lines.select(
        "path", (F.col("at") + 1).cast("long").alias("line_no"), keys["area_code"].alias("area_code"),
        keys["Code"].alias("Code"), keys["file_year"].alias("year"), keys["file_quarter"].alias("quarter"),
        number["own_code"], text["industry_code"], text["industry_title"], number["agglvl_code"],
        number["total_qtrly_wages"])
