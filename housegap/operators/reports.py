"""Reports over the indices and the metro dimension: chart matrices in long
form, top-k, quantiles, previews and small lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from housegap.functions.codes import area_code, code_from_area, metro_label, month_text
from housegap.functions.ratio import null_nan
from housegap.operators.numbering import numbered

INF = float("inf")


def pressure_pivot(metrics: DataFrame) -> DataFrame:
    """Year x label matrix of mean Zoning_Pressure, non-empty cells only (long form)."""
    return (metrics.filter(F.col("Zoning_Pressure").isNotNull())
            .withColumn("label", metro_label("Area", "Code"))
            .groupBy("Year", "label")
            .agg(null_nan(F.avg("Zoning_Pressure")).alias("mean_pressure")))


def gap_pivot(gaps: DataFrame, years: list[int]) -> DataFrame:
    """Full Year x label matrix of Structural_Gap (long form), missing cells NULL.

    ``years`` are the matrix's years, which the input covers.
    Two input rows for one cell fail the job while it runs.
    """
    cells = (gaps.withColumn("label", metro_label("Area", "Code"))
             .groupBy("Year", "label")
             .agg(F.count(F.lit(1)).alias("_n"), F.first("Structural_Gap").alias("_gap"))
             .select("Year", "label",
                     F.when(F.col("_n") > 1, F.raise_error(F.concat(
                         F.lit("repeated cell for "), F.col("label"), F.lit(" in "),
                         F.col("Year").cast("string")))).otherwise(F.col("_gap")).cast("double")
                     .alias("gap")))
    labels = gaps.select(metro_label("Area", "Code").alias("label")).distinct()
    frame = labels.select(F.explode(F.array(*[F.lit(int(y)).cast("long") for y in years]))
                          .alias("Year"), "label")
    return frame.join(cells, ["Year", "label"], "left").select("Year", "label", "gap")


def top_pressure_metros(metrics: DataFrame, k: int = 5) -> DataFrame:
    """Per Year the k metros with the highest Zoning_Pressure (+inf first; ties by Code).

    ``row_number() <= k`` lets Spark keep only k rows per year and partition
    before the shuffle (window group limit).
    """
    w = Window.partitionBy("Year").orderBy(F.col("Zoning_Pressure").desc(), F.col("Code").asc())
    return (metrics.filter(F.col("Zoning_Pressure").isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("long"))
            .filter(F.col("rank") <= k)
            .select("Year", "rank", "Code", "Area", "Zoning_Pressure"))


def approx_pressure_quantiles(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per Year: metros (exact count) and approximate quartiles of finite pressure."""
    zp = F.col("Zoning_Pressure")
    finite = metrics.filter(zp.isNotNull() & ~F.isnan(zp) & (F.abs(zp) != F.lit(INF)))
    q = F.percentile_approx(zp, [0.25, 0.5, 0.75], accuracy)
    return (finite.groupBy("Year").agg(F.count(F.lit(1)).alias("metros"), q.alias("q"))
            .select("Year", "metros", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def first_n(df: DataFrame, order: list, n: int, rank: str = "rank") -> DataFrame:
    """The first n rows by ``order`` with their 1-based rank (a top-n, not a sample)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("long"))


def pressure_preview(metrics: DataFrame, n: int = 10) -> DataFrame:
    """First n metro-years by Area (binary order), Year, Code."""
    return first_n(metrics, [F.col("Area"), F.col("Year"), F.col("Code")], n).select(
        "rank", "Area", "Code", "Year", "Zoning_Pressure")


def zero_permit_years(metrics: DataFrame) -> DataFrame:
    """Metro-years with Permit_Index exactly 0, where pressure is infinite."""
    return (metrics.filter(F.col("Permit_Index") == 0)
            .select("Area", "Code", "Year", "Total_Permits", "Change_Permit", "Wage_Index",
                    "Permit_Index", "Zoning_Pressure"))


def base_year_counts(metros: DataFrame, store_rows: DataFrame, base_year: int) -> DataFrame:
    """Stored base-year rows per metro (repeats counted), 0 when absent."""
    counts = (store_rows.filter(F.col("Year") == int(base_year)).groupBy("Code")
              .agg(F.count(F.lit(1)).alias("base_rows")))
    return (metros.select("Code").join(counts, "Code", "left")
            .select("Code", F.coalesce("base_rows", F.lit(0)).cast("long").alias("base_rows"))
            .withColumn("duplicated", F.col("base_rows") > 1))


def metros_by_code(metros: DataFrame, codes: DataFrame) -> DataFrame:
    """Metros whose Code is in ``codes`` (a one-column key table; unknown codes ignored),
    ordered by Area, Title, Code with their 1-based position."""
    picked = metros.join(codes.select(F.col(codes.columns[0]).cast("long").alias("Code")),
                         "Code", "left_semi")
    return numbered(picked, ["Area", "Title", "Code"], "position").select("position", "Code", "Area", "Title")


def most_common_state(metros: DataFrame) -> DataFrame:
    """One row: the single-state Title held by most metros (ties: alphabetically first)."""
    single = metros.filter(~F.col("Title").rlike("[- ]"))
    return (single.groupBy("Title").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("Title")).limit(1).select("Title"))


def metros_by_state(metros: DataFrame, state: DataFrame | str | None = None, n: int = 8) -> DataFrame:
    """First n metros by Area, Code whose Title equals the state exactly."""
    st = most_common_state(metros) if state is None else state
    if isinstance(st, str):
        picked = metros.filter(F.col("Title") == st)
    else:
        picked = metros.join(st, "Title", "left_semi")
    return first_n(picked, [F.col("Area"), F.col("Code")], n).select("rank", "Code", "Area", "Title")


def area_code_convert(metros: DataFrame) -> DataFrame:
    """Code, area (C + code div 10), back_code (area digits x 10), same_code."""
    return (metros.select("Code", area_code("Code").alias("area"))
            .withColumn("back_code", code_from_area("area"))
            .withColumn("same_code", F.col("back_code") == F.col("Code")))


def metro_labels(metros: DataFrame) -> DataFrame:
    """Code and its unique series label 'Area, Code'."""
    return metros.select("Code", metro_label("Area", "Code").alias("label"))


def quarter_months(file_quarters: DataFrame) -> DataFrame:
    """Each (area_code, Code, Year, Quarter) expanded to its three months and month text."""
    months = F.sequence(F.col("Quarter") * 3 - 2, F.col("Quarter") * 3)
    return (file_quarters.select("area_code", "Code", "Year", "Quarter",
                                 F.explode(months).alias("Month"))
            .withColumn("month_text", month_text("Month")))
