"""Wage CSV files and .xls workbooks, from small files made up for the test."""

import struct

import pytest

from housegap.sources import wage_csv, workbooks


def _csv(spark, **files):
    return spark.createDataFrame([(f"qcew/{n}.csv", bytearray(text.encode())) for n, text in files.items()],
                                 "path string, content binary")


def test_wage_csv_follows_each_header(spark):
    files = _csv(
        spark,
        C1018_2020_1='"agglvl_code","total_qtrly_wages","industry_title","own_code","industry_code"\r\n'
                     '"40",100,"Total, all ""covered""","0","10"\r\n\r\n"44",,"Café","5","44-45"\r\n',
        C1018_2020_2='own_code,total_qtrly_wages,agglvl_code\n0,7,40\n0,7,40',
        C1018_2020_3='agglvl_code,own_code\n40,0\n', C1018_2020_4='', C1018_2020_5='agglvl_code,total_qtrly_wages\n40,1\n')
    got = sorted(tuple(r)[1:] for r in wage_csv.wage_csv_lines(files).collect())
    assert got == [
        (1, "C1018", 10180, 2020, 1, 0, "10", 'Total, all "covered"', 40, 100),
        (1, "C1018", 10180, 2020, 2, 0, None, None, 40, 7),
        (2, "C1018", 10180, 2020, 1, 5, "44-45", "Café", 44, None),
        (2, "C1018", 10180, 2020, 2, 0, None, None, 40, 7)]
    lacking = {r.path[-6:-4]: list(r.missing) for r in wage_csv.unusable_files(files).collect()}
    assert lacking == {"_3": ["total_qtrly_wages"], "_4": ["agglvl_code", "total_qtrly_wages"]}


def _record(kind: int, body: bytes) -> bytes:
    return struct.pack("<HH", kind, len(body)) + body


def _workbook(cells: list[bytes], string_blocks: list[bytes], small: bool) -> bytes:
    """A compound file with one sheet, its stream kept in small or in whole sectors."""
    strings = b"".join(_record(workbooks.CONTINUED if i else workbooks.SHARED_STRINGS, b)
                       for i, b in enumerate(string_blocks))
    head = _record(0x809, b"\0" * 16)
    place = len(head) + 12 + len(strings) + 4
    stream = (head + _record(workbooks.SHEET_PLACE, struct.pack("<IHBB", place, 0, 0, 0)) + strings
              + _record(workbooks.END, b"") + head + b"".join(cells) + _record(workbooks.END, b""))
    if not small:
        stream = stream.ljust(4096, b"\0")
    size, sectors = len(stream), -(-len(stream) // 512)
    free, end, table = 0xFFFFFFFF, 0xFFFFFFFE, 0xFFFFFFFD
    chain = [table, end, end] + [i + 1 for i in range(3, 2 + sectors)] + [end]
    links = struct.pack("<128I", *chain, *[free] * (128 - len(chain)))
    pieces = -(-size // 64)
    small_links = struct.pack("<128I", *range(1, pieces), end, *[free] * (128 - pieces)) if small else b"\0" * 512

    def entry(name: str, start: int, length: int) -> bytes:
        raw = (name + "\0").encode("utf-16-le")
        return raw.ljust(64, b"\0") + struct.pack("<H", len(raw)) + b"\0" * 50 + struct.pack("<III", start, length, 0)
    listing = entry("Root Entry", 3 if small else end, size) + entry("Workbook", 0 if small else 3, size)
    header = (workbooks.MAGIC + b"\0" * 16 + struct.pack("<5H", 62, 3, 0xFFFE, 9, 6) + b"\0" * 10
              + struct.pack("<9I", 1, 1, 0, 4096, 2 if small else end, int(small), end, 0, 0)
              + struct.pack("<108I", *[free] * 108))
    return header + links + listing.ljust(512, b"\0") + small_links + stream.ljust(sectors * 512, b"\0")


@pytest.mark.parametrize("small", [True, False])
def test_first_sheet_of_a_workbook(spark, small):
    # Three shared strings; the last goes on in a second block, there in wide characters.
    blocks = [struct.pack("<II", 3, 3) + struct.pack("<HB", 4, 0) + b"CBSA" + struct.pack("<HB", 2, 1)
              + "é ".encode("utf-16-le") + struct.pack("<HB", 5, 0) + b"Tot", b"\1" + "al".encode("utf-16-le")]
    at = struct.Struct("<HHH")
    cells = [
        _record(workbooks.SHARED_TEXT, at.pack(0, 1, 0) + struct.pack("<I", 0)),
        _record(workbooks.SHARED_TEXT, at.pack(0, 2, 0) + struct.pack("<I", 2)),
        _record(workbooks.SHARED_TEXT, at.pack(2, 0, 0) + struct.pack("<I", 1)),
        _record(workbooks.NUMBER, at.pack(2, 1, 0) + struct.pack("<d", 85.6)),
        _record(workbooks.SHORT_NUMBER, at.pack(2, 2, 0) + struct.pack("<I", 100 << 2 | 2)),
        _record(workbooks.SHORT_NUMBERS, struct.pack("<HHHIHIH", 3, 0, 0, (-7 << 2 | 2) & 0xFFFFFFFF, 0, 1250 << 2 | 3, 1)),
        _record(0x201, at.pack(5, 0, 0)),
    ]
    files = spark.createDataFrame([("a.xls", bytearray(_workbook(cells, blocks, small))), ("b.xls", bytearray(b"<html>")),
                                   ("c.xls", bytearray(workbooks.MAGIC)), ("d.xls", None)], "path string, content binary")
    rows = workbooks.read_workbooks(files).collect()
    assert {r.row_no: r.cells for r in rows if r.path == "a.xls"} == {
        0: [None, "CBSA", "Total"], 1: [], 2: ["é ", "85.6", "100"], 3: ["-7", "12.5"]}
    assert sorted(r.path for r in rows if r.problem) == ["b.xls", "c.xls", "d.xls"]
