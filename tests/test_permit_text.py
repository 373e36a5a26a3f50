"""Fixed-width report parsing: a made-up report with its expected records."""

from housegap.sources import permit_text

# A made-up report in the published layout: 11 heading lines, then records.
HEAD = [f"heading line {i}" for i in range(1, 12)]
BODY = [
    ("999 10180 Abilene, TX", "30 20 2 3 5 1 91"),
    ("", None),
    ("122 12060 Atlanta-Sandy Springs-Roswell,", ""),
    ("  GA", "900 700 4 6 190 9 97.5"),
    ("  orphan", "1 1 0 0 0 0 50"),
    ("184 10420 Akron, OH", ""),
    ("999 10580 Six, NY", "1 1 0 0 0 0"),
    ("999 10740 Decimal, NM", "1.5 1 0 0 0 0 50"),
    ("999 10900 Negative, PA", "-1 1 0 0 0 0 50"),
    ("11100     One code, TX", "1 1 0 0 0 0 50"),
    ("999 41900 San Germán, PR", "0 0 0 0 0 0 100"),
    ("999 11460 Dangling, MI", ""),
    (" * footnote", None),
    ("999 11540 After footer, WI", "1 1 0 0 0 0 50"),
]


def _report(newline: str) -> bytes:
    lines = list(HEAD)
    for left, data in BODY:
        lines.append(left if data is None else left.ljust(49) + data)
    return newline.join(lines).encode("latin-1") + newline.encode()


def _files(spark, newline):
    return spark.createDataFrame([("bps/txt/r00/tb3u201910.txt", bytearray(_report(newline)))],
                                 "path string, content binary")


def test_records_and_typing_lf_and_crlf(spark):
    for nl in ("\n", "\r\n"):
        recs = permit_text.text_records(_files(spark, nl))
        got = {r.line_no: (r.code, r.name, r.raw_data) for r in recs.collect()}
        assert sorted(got) == [12, 14, 17, 18, 19, 20, 21, 22]
        assert got[14][1] == "Atlanta-Sandy Springs-Roswell, GA"
        assert got[17] == ("184 10420", "Akron, OH", "")
        typed = {r.line_no: r for r in permit_text.typed_records(recs).collect()}
        assert sorted(typed) == [12, 14, 22]
        assert typed[12].Total == 30 and typed[14].Total == 900 and typed[14].Coverage == 97.5
        assert typed[22].Name == "San Germán, PR" and typed[22].Total == 0
        rejected = {r.line_no: r.reason for r in permit_text.rejected_records(recs).collect()}
        assert rejected == {17: "Unexpected data length", 18: "Unexpected data length", 19: "Non-integer count",
                            20: "Non-numeric data value found", 21: "Unexpected code format"}
