"""Quarterly wage files: one file per (area, year, quarter), keyed by its name.

A wage file is named ``C<4 digits>_<year>_<quarter>.csv``; the digits are the
metro code without its last digit. Rows arrive either as a table of file lines
(``file_name``, ``row_no`` plus the CSV columns); columns are bound by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Wage file names: area code, year, quarter 1-4.
WAGE_FILE_PATTERN = r"^(C(\d{4}))_(\d{4})_([1-4])\.csv$"
# Columns every wage file must carry.
REQUIRED_WAGE_COLUMNS = ("agglvl_code", "total_qtrly_wages")
# Aggregation level of the metro total over all ownerships and industries.
METRO_TOTAL_LEVEL = 40


def file_keys(name_col="file_name") -> dict:
    """Columns parsed from a wage file name; NULL when the name does not match.

    A name that matches has its parts at fixed places, which are far cheaper to cut out than to match again.
    """
    c = F.col(name_col) if isinstance(name_col, str) else name_col
    ok = c.rlike(WAGE_FILE_PATTERN)
    return {
        "area_code": F.when(ok, F.substring(c, 1, 5)),
        "Code": F.when(ok, F.substring(c, 2, 4).cast("long") * 10),
        "file_year": F.when(ok, F.substring(c, 7, 4).cast("long")),
        "file_quarter": F.when(ok, F.substring(c, 12, 1).cast("long")),
    }


def wage_csv_scan(rows: DataFrame) -> DataFrame:
    """Typed wage lines of well-named files, keys taken from the file name."""
    missing = [c for c in REQUIRED_WAGE_COLUMNS if c not in rows.columns]
    if missing:
        raise ValueError(f"wage rows lack required columns: {missing}")
    keys = file_keys()
    return (
        rows.filter(F.col("file_name").rlike(WAGE_FILE_PATTERN))
        .select(
            keys["area_code"].alias("area_code"), keys["Code"].alias("Code"),
            keys["file_year"].alias("file_year"), keys["file_quarter"].alias("file_quarter"),
            "file_name", F.col("row_no").cast("long").alias("row_no"),
            F.col("agglvl_code").cast("long").alias("agglvl_code"),
            F.col("own_code").cast("long").alias("own_code"),
            F.col("industry_code").cast("string").alias("industry_code"),
            F.col("total_qtrly_wages").cast("long").alias("total_qtrly_wages"),
        )
    )


def first_metro_total(rows: DataFrame) -> DataFrame:
    """Per file, the metro-total row (level 40) with the least row_no.

    ``min_by`` keeps a fixed-width buffer, so the aggregate runs hash-based and
    partial: each input partition collapses to one row per file before the
    shuffle, so a metro whose files hold a large share of all lines costs no
    more than any other. Returns file_name, row_no, total_qtrly_wages (NULL
    when the first row's value is NULL) and candidates (level-40 rows).
    """
    lvl = rows.filter(F.col("agglvl_code") == METRO_TOTAL_LEVEL)
    return (lvl.groupBy("file_name")
            .agg(F.min(F.col("row_no").cast("long")).alias("row_no"),
                 F.min_by(F.col("total_qtrly_wages").cast("long"),
                          F.col("row_no").cast("long")).alias("total_qtrly_wages"),
                 F.count(F.lit(1)).alias("candidates")))
