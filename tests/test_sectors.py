"""Ownership totals, industry sectors and building sizes, from a few lines written for the test."""

import pytest

from housegap.functions.ratio import INF
from housegap.operators import housing_types, sectors
from housegap.sources import permit_months

LINES = ("file_name string, row_no long, own_code long, industry_code string, agglvl_code long, disclosure_code string, "
         "total_qtrly_wages long")
METROS = "Code long, Area string, Title string"


def test_wage_totals_against_ownership_totals(spark):
    def lines(quarter, total, *owners, more=()):
        name = f"C0001_2020_{quarter}.csv"
        return [(name, 0, 0, "10", 40, None, total), *[(name, i + 1, o, "10", 41, d, w) for i, (o, d, w) in enumerate(owners)],
                *[(name, 90 + i, 0, "10", 40, None, w) for i, w in enumerate(more)]]

    rows = [*lines(1, 100, (1, None, 60), (5, None, 43), (5, None, 999)), *lines(1, 100), *lines(2, 100, (1, None, 60), (5, "N", 0)),
            *lines(3, 100, (1, None, 60), more=(100, 7))]
    quarterly = spark.createDataFrame([("A", 10, 2020, q, t) for q, t in ((1, 100), (2, 100), (3, 100), (4, None))],
                                      "Area string, Code long, Year long, Quarter long, Total_Wages long")
    got = {r.Quarter: tuple(r)[5:] for r in sectors.wage_total_check(quarterly, spark.createDataFrame(rows, LINES)).collect()}
    assert got == {1: (1, 103, "match"), 2: (1, 60, "undisclosed"), 3: (2, 60, "differs"), 4: (0, None, "no_total")}


def test_sector_contributions_add_up_to_growth(spark):
    parts = [(2020, "11", None, 40), (2020, "22", None, 60), (2021, "11", None, 50), (2021, "31-33", None, 10), (2021, "44-45", "N", 0),
             (2022, "11", None, 50)]
    rows = [(f"C0001_{y}_1.csv", i, 5, code, 44, hidden, wages) for i, (y, code, hidden, wages) in enumerate(parts)]
    annual = spark.createDataFrame([("A", 10, 2020, 100, 100.0, None), ("A", 10, 2021, 120, 120.0, 20.0), ("A", 10, 2022, 0, 0.0, -100.0),
                                    ("A", 10, 2023, 9, 9.0, INF)],
                                   "Area string, Code long, Year long, Total_Wages long, Real_Total_Wages double, Change_Real_Wage double")
    prices = spark.createDataFrame([(2023, 1.0)], "year long, cpi double")
    metros = spark.createDataFrame([(10, "A", "TX")], METROS)
    got = {(r.Year, r.sector): (r.Wages, r.Contribution) for r in sectors.industry_wage_growth(
        metros, spark.createDataFrame(rows, LINES), annual, prices, range(2020, 2024), 2023).collect()}
    assert got == {
        (2021, "11"): (50, pytest.approx(10)), (2021, "22"): (0, pytest.approx(-60)), (2021, "31-33"): (10, pytest.approx(10)),
        (2021, "44-45"): (None, None), (2021, "rest"): (60, pytest.approx(60)),
        (2022, "11"): (50, pytest.approx(0)), (2022, "31-33"): (0, pytest.approx(-10 / 1.2)), (2022, "44-45"): (0, None),
        (2022, "rest"): (-50, pytest.approx(-100 + 10 / 1.2)),
        (2023, "11"): (0, None), (2023, "rest"): (9, None)}


def test_units_by_building_size_from_both_eras(spark):
    lines = ["heading"] * 11 + ["999 10180 Abilene, TX".ljust(49) + "30 20 2 3 5 1 91", "999 10180 Abilene, TX".ljust(49) + "9 9 0 0 0 0 91"]
    reports = spark.createDataFrame([("bps/txt/r00/tb3u201910.txt", bytearray("\n".join(lines).encode("latin-1")))],
                                    "path string, content binary")
    sheet = [["CSA", "CBSA", "Name", "Total", "1 Unit", "2 Units", "3 and 4 Units", "5 Units or More", "1 Unit"],
             ["999", "10180", "Abilene", "(S)", " 1 ", "0", "0", "4", "700"], ["999", "12060", "Atlanta", "5", "5", "(S)", "0", "0", "5"]]
    grid = spark.createDataFrame([("bps/xls/r00/cbsamonthly_201911.xls", i, c) for i, c in enumerate(sheet)],
                                 "path string, row_no long, cells array<string>")
    records = permit_months.text_month_records(reports, units=True).unionByName(permit_months.sheet_month_records(grid, units=True))
    metros = spark.createDataFrame([(10180, "Abilene", "TX"), (12060, "Atlanta", "GA")], METROS)
    got = {r.Code: tuple(r)[3:] for r in housing_types.housing_type_mix(metros, records, [2019]).collect()}
    assert got == {10180: (2, 21, 5, 9, pytest.approx(14 / 35)), 12060: (0, None, None, None, None)}
