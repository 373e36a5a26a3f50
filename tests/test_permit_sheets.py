from housegap.sources import permit_sheets

GRID = [
    (0, ["Permits by CBSA"]),
    (1, ["CSA", " CBSA ", "Name", "Total", None, "Total", "", "Total"]),
    (2, ["999", "10180", "Abilene, TX", "30", None, "95", None, "7"]),
    (3, [None, "Source: survey"]),
]


def _grid(spark, rows, path="bps/xls/r00/cbsamonthly_202401.xls"):
    return spark.createDataFrame([(path, n, c) for n, c in rows], permit_sheets.GRID_SCHEMA)


def test_header_names_and_records(spark):
    g = _grid(spark, GRID)
    names = [r.name for r in permit_sheets.column_names(g).orderBy("position").collect()]
    assert names == ["CSA", "CBSA", "Name", "Total", "nan", "Total_year_to_date",
                     "nan_year_to_date", "Total_year_to_date_2"]
    body = permit_sheets.header_locate(g).collect()
    assert [r.row_no for r in body] == [2, 3] and body[0].header_row_no == 1
    recs = permit_sheets.sheet_records(g).collect()
    assert [(r.CBSA, r.Name, r.Total) for r in recs] == [(10180, "Abilene, TX", 30)]
    assert permit_sheets.missing_required(g).count() == 0


def test_lowercase_header_is_found_but_fails_required(spark):
    rows = [(0, ["title"]), (1, ["csa", "cbsa", "Name", "Total"]), (2, ["1", "10180", "A", "(S)"])]
    g = _grid(spark, rows)
    assert [r.header_row_no for r in permit_sheets.header_rows(g).collect()] == [1]
    missing = permit_sheets.missing_required(g).collect()
    assert [list(r.missing) for r in missing] == [["CBSA"]]
    assert permit_sheets.sheet_records(g).count() == 0


def test_fallback_header_row(spark):
    rows = [(i, [f"t{i}"]) for i in range(6)] + [(6, ["X", "Y"]), (7, ["1", "2"])]
    g = _grid(spark, rows)
    assert [r.header_row_no for r in permit_sheets.header_rows(g).collect()] == [6]
    assert [list(r.missing) for r in permit_sheets.missing_required(g).collect()] == [["CBSA", "Name", "Total"]]
