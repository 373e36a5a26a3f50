"""Whole jobs over a folder of small tables written for the test, run once and run again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from housegap.plans import analysis, jobs, warehouse
from housegap.plans.requests import request
from housegap.session import work_path
from housegap.sources import marts, partitions, stores
from housegap.sources.versions import current_version

T0 = dt.datetime(2024, 1, 1)


def _report(month, *records):
    text = "\n".join(["heading"] * 11 + [f"999 {code} {name}".ljust(49) + f"{total} {total} 0 0 0 0 90" for code, name, total in records])
    return f"bps/txt/r00/tb3u{month}.txt", bytearray(text.encode("latin-1"))


@pytest.fixture(scope="module")
def root(spark):
    """Three metros; 12060 has no permit records, and 10420 no wage total in the first quarter of 2015."""
    out = work_path(spark, "small_panel")
    codes = {10180: "Abilene", 10420: "Akron", 12060: "Atlanta"}
    wages = [(f"C{c // 10}_{y}_{q}.csv", 0, 41 if (c, y, q) == (10420, 2015, 1) else 40, None if (c, y, q) == (10180, 2015, 2) else y + q)
             for c in codes for y in (2014, 2015, 2016) for q in (1, 2, 3, 4)]
    tables = {
        "metro_areas": ([(c, a, "OH" if c == 10420 else "TX") for c, a in codes.items()], "Code long, Area string, Title string"),
        "price_index": ([(y, 100.0) for y in range(2014, 2025)], "year long, cpi double"),
        "wage_file_rows": (wages, "file_name string, row_no long, agglvl_code long, total_qtrly_wages long"),
        "permit_report_files": ([_report(f"{y}{m:02d}", (10180, "Abilene", y - 2010), (10420, "Akron", 7))
                                 for y in (2014, 2015, 2016) for m in range(1, 13)], "path string, content binary"),
        "permit_sheet_rows": ([], "path string, row_no long, cells array<string>"),
        "annual_wage_store": ([("Atlanta", 12060, 2013, 5, 5.0, None, T0), ("Atlanta", 12060, 2014, 6, 6.0, 20.0, T0)],
                              stores.with_written_at(stores.WAGE_STORE)),
        "annual_permit_store": ([], stores.with_written_at(stores.PERMIT_STORE)),
        "cache_files": ([("bps/csv/r00/CBSA_2014_01.csv",), ("lake/cbsa_code=10180/year=2014/quarter=1/data.parquet",),
                         ("qcew/C1018_2014_1.csv",), ("qcew/C1018_2014_5.csv",)], "path string"),
        "wage_csv_files": ([("r/C1018_2014_1.csv", bytearray(b"agglvl_code,total_qtrly_wages\n41,1\n40,50\n40,60\n")),
                            ("r/C1018_2014_2.csv", bytearray(b"agglvl_code,total_qtrly_wages\n41,1\n")),
                            ("r/C1018_2014_3.csv", bytearray(b"agglvl_code\n40\n"))], "path string, content binary"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    return out


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _table(spark, path):
    return spark.read.parquet(current_version(spark, path))


def test_reports_list_only_what_no_file_holds(spark, root):
    out = work_path(spark, "reports")
    for _ in range(2):
        analysis.annual_wage_series(spark, root, out)
        analysis.annual_permit_series(spark, root, out)
    early = "Year < 2016 AND Code < 12060"
    assert _rows(_table(spark, f"{out}/empty_quarters").filter(early).select("Code", "Year", "Quarter")) == [(10180, 2015, 2), (10420, 2015, 1)]
    assert _rows(_table(spark, f"{out}/missing_quarters").filter(early).select("Code", "Year", "Quarter")) == [(10420, 2015, 1)]
    missing = _table(spark, f"{out}/missing_months").filter("Year < 2017").groupBy("Code").count()
    assert _rows(missing) == [(12060, 36)]


def test_rebuilding_the_warehouse_keeps_mart_rows(spark, root):
    out = work_path(spark, "warehouse")
    first = _rows(warehouse.warehouse_rebuild(spark, root, out))
    batch = spark.createDataFrame([("A", 1, 2020, 1, 1)], "Area string, Code long, Year long, Quarter long, Total_Wages long")
    marts.replace_by_key(spark, f"{out}/marts", "wages_metrics", batch)
    assert _rows(warehouse.warehouse_rebuild(spark, root, out)) == first and len(first) == 3
    assert marts.read_mart(spark, f"{out}/marts", "wages_metrics").count() == 1


def test_chosen_metros_and_years(spark, root):
    store_dir, mart_dir = work_path(spark, "stores"), work_path(spark, "marts")
    other = spark.createDataFrame([("Akron", 10420, 2015, 1.5)], "Area string, Code long, Year long, Zoning_Pressure double")
    columns = [f for f in marts.MART_SCHEMAS["annual_metrics"] if f.name not in other.columns]
    marts.write_mart(spark, other.withColumns({f.name: F.lit(None).cast(f.dataType) for f in columns}), mart_dir, "annual_metrics")
    marts.register_marts(spark, mart_dir)
    wanted = request(spark, root, [10180, 12060, 99999], years=[2014, 2015, 2016], base_year=2015)
    got = _rows(warehouse.chosen_analysis(spark, root, wanted, store_dir, mart_dir))
    by_key = {(r[1], r[2]): r for r in got}
    assert by_key.keys() == {(c, y) for c in (10180, 12060) for y in (2014, 2015, 2016)}
    assert by_key[10180, 2016][3] == 4 * 2016 + 10
    assert by_key[12060, 2014][5] == pytest.approx(100 * ((4 * 2014 + 10) / 5 - 1))  # against the stored 2013
    assert by_key[10180, 2015][9] == pytest.approx(1) and by_key[10180, 2014][9] is None
    # Marts are read by name, show what was just published, and keep other metros' rows.
    named = spark.sql("SELECT Code, Year, Zoning_Pressure FROM annual_metrics WHERE Code < 12060 AND Year < 2016 ORDER BY Code, Year")
    assert [tuple(r)[:2] for r in named.collect()] == [(10180, 2014), (10180, 2015), (10420, 2015)]
    assert spark.sql("SELECT count(*) FROM permits_metrics").first()[0] == 2 * 36
    held = partitions.current_partitions(spark, f"{store_dir}/wages")
    assert _rows(warehouse.chosen_analysis(spark, root, wanted, store_dir, mart_dir)) == got
    assert partitions.current_partitions(spark, f"{store_dir}/wages") == held
    gaps = spark.read.parquet(f"{store_dir}/refresh_gaps")
    assert gaps.filter("store = 'wages'").count() == 5 and gaps.filter("store = 'permits'").count() == 6


def test_publishing_counts_rows_and_skips_empty_details(spark):
    out = work_path(spark, "publish")
    shape = "Area string, Code long, Year long, Quarter long, Total_Wages long"
    marts.write_mart(spark, spark.createDataFrame([("A", 1, 2020, 1, 1), ("A", 1, 2020, 2, 1)], shape), out, "wages_metrics")
    batch = spark.createDataFrame([("A", 1, 2020, 2, 5), ("B", 2, 2020, 1, 6)], shape)
    assert tuple(warehouse.publish(spark, out, {"wages_metrics": batch}).first()) == ("wages_metrics", "replaced", 1, 2, 3)
    assert tuple(warehouse.publish(spark, out, {"wages_metrics": batch}).first()) == ("wages_metrics", "replaced", 2, 2, 3)
    assert tuple(warehouse.publish(spark, out, {"wages_metrics": batch.limit(0)}).first()) == ("wages_metrics", "skipped", 0, 0, 3)


def test_scorecard_of_each_metro(spark, root):
    out = work_path(spark, "scorecard")
    got = {r.Code: r for r in warehouse.metro_scorecard(spark, root, out).collect()}
    assert _rows(warehouse.metro_scorecard(spark, root, out)) == sorted(map(tuple, got.values()), key=str)
    assert got.keys() == {10180, 10420, 12060}
    assert got[10180].missing_quarters == 8 * 4 + 1 and got[12060].missing_months == 11 * 12
    # Akron's wages fall to nothing in 2017 together with its permits, so no year has a greater pressure than 2016.
    assert (got[10420].peak_year, got[10420].pressure_years) == (2016, 1)
    assert got[12060].peak_pressure is None and got[12060].gap_rank is None


def test_revised_files_replace_lake_partitions(spark, root):
    got = {(r.Code, r.Year): (r.Total_Wages, r.revised_quarters) for r in warehouse.lake_wage_series(spark, root).collect()}
    # Quarter 1 was revised to 50, quarter 2 lost its total, and the file of quarter 3 is unusable.
    assert got[10180, 2014] == (50 + 2017 + 2018, 2) and got[10180, 2016] == (4 * 2016 + 10, 0) and len(got) == 33


def test_manifest_and_dimension_are_replaced(spark, root):
    assert _rows(warehouse.raw_manifest(spark, root)) == [("C1018", 10180, 2014, 1, "qcew/C1018_2014_1.csv")]
    assert _rows(warehouse.metro_dimension_load(spark, root)) == [(10180, "Abilene", "TX"), (10420, "Akron", "OH"), (12060, "Atlanta", "TX")]
