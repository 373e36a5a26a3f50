"""Reports over metro-years, from a few rows written for the test."""

from housegap.functions.ratio import INF
from housegap.operators import permits, reports

METRICS = ("Area string, Code long, Year long, Total_Permits double, Change_Permit double, Wage_Index double, "
           "Permit_Index double, Zoning_Pressure double")


def _metrics(spark, *rows):
    return spark.createDataFrame([(a, c, y, 5.0, 0.0, 1.0, i, z) for a, c, y, i, z in rows], METRICS)


def test_pressure_pivot_means_and_empty_cells(spark):
    m = _metrics(spark, ("A", 10, 2020, 1.0, 1.0), ("A", 10, 2020, 1.0, 2.0), ("A", 20, 2020, 1.0, None), ("B", 20, 2021, 1.0, INF))
    got = {(r.Year, r.label): r.mean_pressure for r in reports.pressure_pivot(m).collect()}
    assert got == {(2020, "A, 10"): 1.5, (2021, "B, 20"): INF}


def test_preview_orders_by_name_year_and_code(spark):
    m = _metrics(spark, ("b", 1, 2020, 1.0, 1.0), ("B", 3, 2021, 1.0, None), ("B", 2, 2020, 1.0, 3.0), ("B", 1, 2020, 1.0, 2.0))
    assert [tuple(r) for r in reports.pressure_preview(m, 3).orderBy("rank").collect()] == [
        (1, "B", 1, 2020, 2.0), (2, "B", 2, 2020, 3.0), (3, "B", 3, 2021, None)]


def test_zero_permit_years(spark):
    m = _metrics(spark, ("A", 1, 2020, 0.0, INF), ("A", 1, 2021, None, None), ("A", 1, 2022, 0.5, 2.0))
    assert [(r.Year, r.Zoning_Pressure) for r in reports.zero_permit_years(m).collect()] == [(2020, INF)]


def test_top_metros_and_quartiles(spark):
    m = _metrics(spark, *[("A", c, 2020, 1.0, float(c)) for c in range(1, 6)], ("A", 9, 2020, 0.0, INF), ("A", 8, 2020, 1.0, 5.0),
                 ("A", 7, 2020, 1.0, None))
    top = sorted((r["rank"], r.Code) for r in reports.top_pressure_metros(m, 3).collect())
    assert top == [(1, 9), (2, 5), (3, 8)]
    assert [tuple(r) for r in reports.approx_pressure_quantiles(m).collect()] == [(2020, 6, 2.0, 3.0, 5.0)]


def test_quarters_expand_to_months(spark):
    q = spark.createDataFrame([("C0001", 10, 2020, 3)], "area_code string, Code long, Year long, Quarter long")
    assert [(r.Month, r.month_text) for r in reports.quarter_months(q).orderBy("Month").collect()] == [(7, "07"), (8, "08"), (9, "09")]


def test_annual_permits_and_missing_months(spark):
    metros = spark.createDataFrame([(10, "A", "TX"), (20, "B", "TX")], "Code long, Area string, Title string")
    records = spark.createDataFrame([(10, 2020, 1, 5, "p", 1), (10, 2020, 1, 9, "p", 2), (10, 2020, 2, None, "p", 1), (10, 2020, 3, 2, "q", 1)],
                                    "CBSA long, Year long, Month long, Total long, path string, ord long")
    totals = permits.annual_permit_totals(permits.monthly_permits(metros, records, [2020]))
    assert {r.Code: r.Total_Permits for r in totals.collect()} == {10: 7.0, 20: 0.0}
    missing = {(r.Code, r.Month) for r in permits.missing_months(metros, records, [2020]).collect()}
    assert missing == {(10, m) for m in range(4, 13)} | {(20, m) for m in range(1, 13)}
