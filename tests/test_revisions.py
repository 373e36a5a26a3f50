"""Coverage, stale stores and revisions on small panels written for the test."""

from housegap.functions.codes import area_code
from housegap.operators import revisions
from housegap.operators.numbering import numbered

QUARTERS = "Area string, Code long, Year long, Quarter long, Total_Wages long"
MONTHS = "Area string, Code long, Year long, Month long, Total_Permits long"


def test_coverage_tells_zeros_from_gaps(spark):
    quarters = [("A", 10, y, q, None if (y, q) == (2017, 1) else 5) for y in range(2014, 2019) for q in range(1, 5)]
    totals = {2014: lambda m: 1, 2015: lambda m: 0, 2016: lambda m: None if m == 3 else 2, 2017: lambda m: None,
              2018: lambda m: 1}
    months = [("A", 10, y, m, total(m)) for y, total in totals.items() for m in range(1, 13)]
    got = {r.Year: tuple(r)[3:] for r in revisions.coverage(spark.createDataFrame(quarters, QUARTERS),
                                                           spark.createDataFrame(months, MONTHS)).collect()}
    assert got == {2014: (4, 12, 12, "full", False), 2015: (4, 12, 0, "zero", True), 2016: (4, 11, 22, "partial", False),
                   2017: (3, 0, None, "gap", False), 2018: (4, 12, 12, "full", False)}


def test_store_drift_names_every_key(spark):
    shape = "Code long, Year long, Total_Wages long"
    stored = spark.createDataFrame([(1, 2020, 5), (2, 2020, 5), (9, 2020, 5)], shape)
    fresh = spark.createDataFrame([(1, 2020, 5), (2, 2020, 6), (3, 2020, 7)], shape)
    got = {r.Code: (r.stored_total, r.fresh_total, r.status)
           for r in revisions.store_drift(stored, fresh, "wages", "Total_Wages").collect()}
    assert got == {1: (5.0, 5.0, "same"), 2: (5.0, 6.0, "stale"), 3: (None, 7.0, "missing"), 9: (5.0, None, "orphan")}


def test_revisions_replace_and_fill_but_never_erase(spark):
    detail = spark.createDataFrame([("A", 10, 2020, 1, 5), ("A", 10, 2020, 2, None), ("A", 10, 2020, 3, 6)], QUARTERS)
    lines = spark.createDataFrame([
        ("r1/f", 2, 40, "C0001", 2020, 1, 8), ("r0/f", 9, 40, "C0001", 2020, 1, 7), ("r0/f", 1, 41, "C0001", 2020, 1, 1),
        ("r0/f", 1, 40, "C0001", 2020, 2, 3), ("r0/f", 1, 40, "C0001", 2020, 3, None), ("r0/f", 2, 40, "C0001", 2020, 3, 2)],
        "path string, line_no long, agglvl_code long, area_code string, year long, quarter long, total_qtrly_wages long")
    new = revisions.apply_revisions(detail.withColumn("area_code", area_code("Code")), revisions.revised_quarters(lines),
                                    ["area_code", "Year", "Quarter"], "Total_Wages")
    assert {r.Quarter: r.Total_Wages for r in new.collect()} == {1: 7, 2: 3, 3: 6}


def test_numbers_run_through_all_ranges(spark):
    df = spark.range(1000).selectExpr("(id * 7919) % 1000 AS v").repartition(6)
    assert [tuple(r) for r in numbered(df, ["v"], "n").orderBy("v").collect()] == [(i, i + 1) for i in range(1000)]
