"""Column expressions shared by all operators (pure, JVM-side)."""

from housegap.functions.codes import (area_code, code_from_area, metro_label, month_text,
                                      quarter_of_month, strip_ws, WS)
from housegap.functions.ratio import growth_factor, null_nan, pct_change, ratio

__all__ = ["area_code", "code_from_area", "metro_label", "month_text", "quarter_of_month",
           "strip_ws", "WS", "growth_factor", "null_nan", "pct_change", "ratio"]
