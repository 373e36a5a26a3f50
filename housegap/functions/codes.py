"""Key conversions and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip/str.split see it in Latin-1 text: ASCII
# space and controls \t \n \v \f \r, the separators \x1c-\x1f, NEL and NBSP.
WS = "[\\s\\x1c-\\x1f\\x85\\xa0]"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip_ws(x) -> Column:
    """Trim white space (not only blanks) from both ends."""
    return F.regexp_replace(_c(x), f"^{WS}+|{WS}+$", "")


def area_code(code) -> Column:
    """Metro code to wage-file area code: 'C' + (code div 10), at least four digits."""
    return F.format_string("C%04d", F.floor(_c(code).cast("long") / 10).cast("long"))


def code_from_area(area) -> Column:
    """Wage-file area code back to a metro code: its digits times 10."""
    return F.regexp_extract(_c(area), r"^C(\d+)$", 1).try_cast("long") * 10


def metro_label(area, code) -> Column:
    """Unique series label 'Area, Code' (Area unchanged, Code in decimal)."""
    return F.concat(_c(area), F.lit(", "), _c(code).cast("long").cast("string"))


def month_text(month) -> Column:
    """Month number as two-digit text ('01')."""
    return F.format_string("%02d", _c(month).cast("int"))


def quarter_of_month(month) -> Column:
    """Calendar quarter holding a month: (month + 2) div 3."""
    return F.floor((_c(month).cast("long") + 2) / 3).cast("long")
