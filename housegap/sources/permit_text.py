"""Fixed-width monthly permit reports (the text era, to 2019-10).

Each report is one row of a binary-file table (``path``, ``content``). The
whole parse of a file runs inside that row with Spark's array functions, so
reading the reports needs no shuffle: lines are split, the heading and footer
cut off, wrapped names joined with the following line, and records emitted
with ``inline``. Offsets are 0-based and half-open in the docstrings and
1-based in Spark's ``substring``.

Layout: 11 heading lines; then per metro a *head* line starting with a digit,
holding the CSA and metro code in [0, 9), the name in [10, 49) and seven
numbers from column 49 on. A head without numbers waits for the next kept line:
when that line is not a head, it carries the rest of the name in [0, 49) and the
numbers; when it is a head, the waiting head is emitted with no data (and later
rejected). A line whose trimmed text starts with ``*`` ends the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from housegap.functions.codes import WS

HEADING_LINES = 11
CODE_END, NAME_START, DATA_START = 9, 10, 49
RECORD_COLUMNS = ("path", "line_no", "code", "name", "raw_data")
TYPED_COLUMNS = ("path", "line_no", "CSA", "CBSA", "Name", "Total", "Unit1", "Unit2",
                 "Unit3_4", "Unit5p", "Structures5p", "Coverage")
# Text-era file names: tb3u + year + month.
TEXT_FILE_PATTERN = r"tb3u(\d{4})(\d{2})\.txt$"


def _lit(s: str) -> str:
    """A SQL string literal holding s exactly."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _strip(e: str) -> str:
    return f"regexp_replace({e}, {_lit(f'^{WS}+|{WS}+$')}, '')"


def _records_expr(content: str = "content") -> str:
    lines = f"split(decode({content}, 'ISO-8859-1'), '\\n')"
    numbered = (f"transform({lines}, (l, i) -> named_struct("
                f"'no', cast(i + 1 AS BIGINT), 't', regexp_replace(l, '\\r$', '')))")
    footer_at = (f"array_position(transform(numbered, x -> x.no > {HEADING_LINES} "
                 f"AND regexp_replace(x.t, {_lit(f'^{WS}+')}, '') LIKE '*%'), true)")
    footer = f"CASE WHEN {footer_at} = 0 THEN size(numbered) ELSE {footer_at} - 1 END"
    kept = (f"filter(slice(numbered, 1, footer), x -> x.no > {HEADING_LINES} "
            f"AND NOT x.t RLIKE {_lit(f'^{WS}*$')})")
    flagged = ("transform(kept, x -> named_struct('no', x.no, 't', x.t, "
               "'head', substring(x.t, 1, 1) RLIKE '^[0-9]$', "
               f"'has_data', substring(x.t, {DATA_START + 1}) RLIKE '[0-9]'))")
    code = f"{_strip(f'substring(x.t, 1, {CODE_END})')}"
    short_name = _strip(f"substring(x.t, {NAME_START + 1}, {DATA_START - NAME_START})")
    long_name = _strip(f"substring(x.t, {NAME_START + 1})")
    cont_name = _strip(f"substring(n.t, 1, {DATA_START})")
    record = (
        "zip_with(flagged, slice(flagged, 2, greatest(size(flagged) - 1, 0)), "
        "(x, n) -> named_struct('x', x, 'n', n))"
    )
    emit = (
        "filter(transform(pairs, p -> CASE "
        f"WHEN NOT p.x.head THEN NULL "
        f"WHEN p.x.has_data THEN named_struct('line_no', p.x.no, 'code', {code.replace('x.t', 'p.x.t')}, "
        f"'name', {short_name.replace('x.t', 'p.x.t')}, 'raw_data', substring(p.x.t, {DATA_START + 1})) "
        f"WHEN p.n IS NULL THEN NULL "
        f"WHEN p.n.head THEN named_struct('line_no', p.x.no, 'code', {code.replace('x.t', 'p.x.t')}, "
        f"'name', {long_name.replace('x.t', 'p.x.t')}, 'raw_data', '') "
        f"ELSE named_struct('line_no', p.x.no, 'code', {code.replace('x.t', 'p.x.t')}, "
        f"'name', concat({long_name.replace('x.t', 'p.x.t')}, ' ', {cont_name.replace('n.t', 'p.n.t')}), "
        f"'raw_data', substring(p.n.t, {DATA_START + 1})) END), r -> r IS NOT NULL)"
    )
    return numbered, footer, kept, flagged, record, emit


def text_records(files: DataFrame) -> DataFrame:
    """Untyped records of every report: path, line_no (of the head), code, name, raw_data."""
    numbered, footer, kept, flagged, pairs, emit = _records_expr()
    return (
        files.select("path", F.expr(numbered).alias("numbered"))
        .select("path", "numbered", F.expr(footer).alias("footer"))
        .select("path", F.expr(kept).alias("kept"))
        .select("path", F.expr(flagged).alias("flagged"))
        .select("path", F.expr(pairs).alias("pairs"))
        # The records stay an expression of the generator: from a column, Spark would infer
        # a filter on its size and run the whole parse a second time for it.
        .select("path", F.expr(f"inline({emit})"))
    )


def _typing_columns(records: DataFrame) -> DataFrame:
    ws_split = f"{WS}+"
    code_tok = F.split(F.expr(_strip("code")), ws_split)
    data_tok = F.split(F.expr(_strip("raw_data")), ws_split)
    return records.select(
        "path", "line_no", "code", "name", "raw_data",
        F.when(F.expr(_strip("code")) == "", F.array()).otherwise(code_tok).alias("code_tok"),
        F.when(F.expr(_strip("raw_data")) == "", F.array()).otherwise(data_tok).alias("data_tok"),
    ).withColumn(
        "reason",
        F.when(F.size("code_tok") != 2, F.lit("Unexpected code format"))
        .when(F.size("data_tok") != 7, F.lit("Unexpected data length"))
        .when(F.exists("data_tok", lambda t: ~t.rlike(r"^(?=.*[0-9])[0-9]*\.?[0-9]*$")),
              F.lit("Non-numeric data value found"))
        .when(F.exists(F.slice("data_tok", 1, 6), lambda t: ~t.rlike(r"^[0-9]+$")),
              F.lit("Non-integer count")),
    )


def typed_records(records: DataFrame) -> DataFrame:
    """Valid records typed into ten columns (plus path and line_no)."""
    t = _typing_columns(records).filter(F.col("reason").isNull())
    def tok(i):
        return F.try_element_at("data_tok", F.lit(i))

    return t.select(
        "path", "line_no",
        F.try_element_at("code_tok", F.lit(1)).alias("CSA"), F.try_element_at("code_tok", F.lit(2)).alias("CBSA"),
        F.col("name").alias("Name"),
        *[tok(i).try_cast("long").alias(n) for i, n in
          enumerate(("Total", "Unit1", "Unit2", "Unit3_4", "Unit5p", "Structures5p"), start=1)],
        tok(7).try_cast("double").alias("Coverage"),
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that fail validation: path, line_no, code, name, raw_data, reason."""
    return (_typing_columns(records).filter(F.col("reason").isNotNull())
            .select("path", "line_no", "code", "name", "raw_data", "reason"))
