"""Index rules on a small hand-made panel (values chosen for the test)."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from housegap.operators import indices, permits, reports, wages

PANEL = [  # Year, Total_Wages, Total_Permits
    (2019, 1000, 100.0), (2020, 1100, 120.0), (2021, 1200, 0.0), (2022, 1300, 0.0),
    (2023, 1400, 60.0), (2024, 1500, 90.0), (2025, 1600, 90.0)]
CPI = [(2019, 255.657), (2020, 258.811), (2021, 270.970), (2022, 292.655), (2023, 304.702),
       (2024, 314.175)]
INF = float("inf")


def _series(spark, area_permit="Metro A"):
    w = spark.createDataFrame([("Metro A", 10180, y, tw) for y, tw, _ in PANEL],
                              "Area string, Code long, Year long, Total_Wages long")
    cpi = spark.createDataFrame(CPI, "year long, cpi double")
    aw = wages.wage_growth(wages.real_wages(w, cpi, 2024))
    p = spark.createDataFrame([(area_permit, 10180, y, tp) for y, _, tp in PANEL],
                              "Area string, Code long, Year long, Total_Permits double")
    return aw, permits.permit_growth(p)


def test_zoning_pressure_panel(spark):
    aw, ap = _series(spark)
    got = {r.Year: r for r in indices.zoning_pressure(aw, ap).collect()}
    assert got[2019].Wage_Index is None and got[2019].Zoning_Pressure is None
    assert round(got[2020].Real_Total_Wages, 6) == 1335.308391
    assert round(got[2020].Zoning_Pressure, 6) == 0.905496
    assert got[2021].Permit_Index == 0.0 and got[2021].Zoning_Pressure == INF
    assert got[2022].Permit_Index is None and got[2022].Zoning_Pressure is None
    assert got[2023].Permit_Index == INF and got[2023].Zoning_Pressure == 0.0
    assert round(got[2024].Zoning_Pressure, 6) == 0.692749
    assert got[2025].Real_Total_Wages == 1600.0 and round(got[2025].Zoning_Pressure, 6) == 1.066667


def test_structural_gap_panel_and_law(spark):
    aw, ap = _series(spark)
    got = {r.Year: r for r in indices.structural_gap(aw, ap, 2020).collect()}
    assert sorted(got) == [2020, 2021, 2022, 2023, 2024, 2025]
    assert got[2020].Structural_Gap == 1.0
    assert got[2021].Structural_Gap == INF and got[2022].Structural_Gap == INF
    assert round(got[2023].Structural_Gap, 6) == 2.162085
    assert round(got[2025].Structural_Gap, 6) == 1.597633


def test_missing_base_gives_null_and_repeated_base_fails(spark):
    aw, ap = _series(spark)
    no_base = indices.structural_gap(aw.filter("Year != 2020"), ap, 2020).collect()
    assert all(r.Structural_Gap is None for r in no_base)
    doubled = aw.unionByName(aw.filter("Year = 2020"))
    with pytest.raises(PySparkException):
        indices.structural_gap(doubled, ap, 2020).collect()


def test_annual_join_needs_equal_names(spark):
    aw, ap = _series(spark, area_permit="Metro B")
    assert indices.zoning_pressure(aw, ap).count() == 0
    assert indices.cumulative_join(aw, ap, 2020).count() == len(PANEL)


def test_published_rows(spark):
    # Published result rows: prior-year wages solved from the published Wage_Index.
    cpi = spark.createDataFrame([(2017, 245.120), (2018, 251.107), (2020, 258.811), (2021, 270.970),
                                 (2024, 314.175)], "year long, cpi double")
    w = spark.createDataFrame([("M", 13780, 2017, 4380684816), ("M", 13780, 2018, 4549000197),
                               ("N", 13781, 2020, 4699674329), ("N", 13781, 2021, 5020028769)],
                              "Area string, Code long, Year long, Total_Wages long")
    aw = wages.wage_growth(wages.real_wages(w, cpi, 2024))
    p = spark.createDataFrame([("M", 13780, 2017, 5.0), ("M", 13780, 2018, 0.0),
                               ("N", 13781, 2020, 7.0), ("N", 13781, 2021, 0.0)],
                              "Area string, Code long, Year long, Total_Permits double")
    got = {r.Year: r for r in indices.zoning_pressure(aw, permits.permit_growth(p))
           .filter(F.col("Year").isin(2018, 2021)).collect()}
    assert got[2018].Wage_Index == 1.0136636585673757
    assert got[2021].Wage_Index == 1.0202343970171752
    assert got[2018].Change_Permit == -100.0 and got[2018].Permit_Index == 0.0
    assert math.isinf(got[2021].Zoning_Pressure)


def test_gap_matrix_is_full_and_repeated_cells_fail(spark):
    gaps = spark.createDataFrame([("A", 10, 2015, 1.0), ("A", 10, 2016, 1.5), ("B", 20, 2016, None)],
                                 "Area string, Code long, Year long, Structural_Gap double")
    got = {(r.Year, r.label): r.gap for r in reports.gap_pivot(gaps, [2015, 2016]).collect()}
    assert got == {(2015, "A, 10"): 1.0, (2016, "A, 10"): 1.5, (2015, "B, 20"): None, (2016, "B, 20"): None}
    with pytest.raises(Exception, match="repeated cell for A, 10 in 2016"):
        reports.gap_pivot(gaps.unionByName(gaps.filter("Year = 2016 AND Code = 10")), [2015, 2016]).collect()


def test_missing_wage_quarters(spark):
    metros = spark.createDataFrame([(10180, "A", "TX")], "Code long, Area string, Title string")
    rows = spark.createDataFrame([("C1018_2020_1.csv", 40), ("C1018_2020_2.csv", 41), ("C1018_2020_3.csv.tmp", 40)],
                                 "file_name string, agglvl_code long")
    got = {r.Quarter: r.file_present for r in wages.missing_quarters(metros, rows, [2020]).collect()}
    assert got == {2: True, 3: False, 4: False}
