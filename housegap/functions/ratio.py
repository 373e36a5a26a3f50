"""Division with the index rules: x/0 is +inf or -inf by the sign of x, 0/0 is
missing, NULL propagates and NaN never leaves the function.

ANSI mode makes ``x / 0`` raise and ``try_divide`` returns NULL, so neither gives
the infinities the pressure index needs; this expression does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def null_nan(x) -> Column:
    """NaN becomes NULL; other values, infinities included, pass unchanged."""
    x = _c(x).cast("double")
    return F.nanvl(x, F.lit(None).cast("double"))


def ratio(num, den) -> Column:
    """num / den as a double with the zero-divisor rules above."""
    n, d = null_nan(num), null_nan(den)
    by_zero = F.when(n > 0, F.lit(INF)).when(n < 0, F.lit(-INF))
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == 0, by_zero)
        .otherwise(null_nan(F.try_divide(n, d)))
    )


def pct_change(current, previous) -> Column:
    """Percent change from previous to current: (current / previous - 1) * 100."""
    return (ratio(current, previous) - F.lit(1.0)) * F.lit(100.0)


def growth_factor(pct) -> Column:
    """A percent change as a growth factor: 1 + pct / 100."""
    return F.lit(1.0) + null_nan(pct) / F.lit(100.0)
