"""Monthly permit totals and month files from made-up reports and workbooks of both eras."""

import pytest

from housegap.operators import permits
from housegap.session import work_path
from housegap.sources import permit_months


def _report(*records: tuple[str, str]) -> bytearray:
    lines = ["heading"] * 11 + [left.ljust(49) + data for left, data in records]
    return bytearray("\n".join(lines).encode("latin-1"))


@pytest.fixture
def records(spark):
    reports = spark.createDataFrame([
        ("bps/txt/r00/tb3u201910.txt", _report(("999 10180 Abilene, TX", "30 20 2 3 5 1 91"),
                                               ("122 12060 Atlanta, GA", "900 700 4 6 190 9 97.5"))),
        ("bps/txt/r01/tb3u201910.txt", _report(("999 10180 Abilene, TX", "99 20 2 3 5 1 91"),
                                               ("184 10420 Akron, OH", "4 4 0 0 0 0 88"))),
    ], "path string, content binary")
    grid = spark.createDataFrame([("bps/xls/r00/cbsamonthly_201911.xls", i, cells) for i, cells in enumerate([
        ["Permits by metro"], [],
        ["CSA", " CBSA ", "Name", "Total", "1 Unit", "Total"],
        ["999", " 10180 ", "Abilene, TX", "7", "7", "70"],
        ["122", "12060", "Atlanta, GA", "(S)", "", "9000"],
        ["A footer line"],
    ])], "path string, row_no long, cells array<string>")
    return permit_months.month_records(reports, grid)


def test_first_record_of_each_month_counts(spark, records):
    metros = spark.createDataFrame([(10180, "Abilene", "TX"), (12060, "Atlanta", "GA"), (10420, "Akron", "OH")],
                                   "Code long, Area string, Title string")
    got = {(r.Code, r.Month): r.Total_Permits for r in permits.monthly_permits(metros, records, [2019]).collect()
           if r.Month in (10, 11)}
    assert got == {(10180, 10): 30, (12060, 10): 900, (10420, 10): 4,
                   (10180, 11): 7, (12060, 11): None, (10420, 11): None}


def test_month_files_round_trip_and_name_a_file_that_lacks_a_column(spark, records):
    out = work_path(spark, "months_test")
    permit_months.write_month_files(records, out)
    back = permit_months.scan_month_files(spark, out)
    assert sorted((r.Month, r.CBSA, r.Total or 0) for r in back.collect()) == [
        (10, 10180, 30), (10, 10180, 99), (10, 10420, 4), (10, 12060, 900), (11, 10180, 7), (11, 12060, 0)]
    (spark.createDataFrame([("10180", "Abilene, TX", "p", "1")], "CBSA string, Name string, path string, ord string")
     .write.option("header", "true").csv(f"{out}/group=r00/Year=2019/Month=12"))
    with pytest.raises(Exception, match="Month=12"):
        permit_months.scan_month_files(spark, out).collect()
