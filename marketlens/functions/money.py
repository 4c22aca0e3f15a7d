"""Money conversion and exact rounded ratios.

Staged money is ``decimal(18,2)``. Ratios are computed exactly in integer
arithmetic and rounded half away from zero once, so no value is rounded twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def to_money(x: Column | str) -> Column:
    """Convert a number (double or decimal) to ``decimal(18,2)``.

    A double is taken at its shortest decimal form and rounded half up to
    cents (1.15 stays 1.15, 0.004 becomes 0.00); NaN, infinities and
    overflow give NULL.
    """
    c = F.col(x) if isinstance(x, str) else x
    return c.try_cast(MONEY)


def _as_int(x: Column, scale: int) -> Column:
    """Exact integer of ``x * 10**scale`` as decimal(38,0)."""
    if scale == 0:
        return x.cast("decimal(38,0)")
    return (x.cast("decimal(38,6)") * F.lit(10**scale)).cast("decimal(38,0)")


def ratio_half_up(num: Column, den: Column, *, num_scale: int = 0, multiplier: int = 1,
                  scale: int = 2) -> Column:
    """``num * multiplier / den`` rounded half away from zero to ``scale`` places.

    ``num_scale`` is the number of decimals ``num`` carries (2 for money,
    0 for counts). ``den`` must be an integer-valued column (a count or a sum
    of counts) or money when ``num_scale`` matches. NULL when ``den`` is 0 or
    NULL. Result type is ``decimal(18, scale)``.
    """
    n = (_as_int(num, num_scale) * F.lit(multiplier * 10**scale)).cast("decimal(38,0)")
    d = _as_int(den, num_scale)
    top = (F.lit(2) * F.abs(n) + F.abs(d)).cast("decimal(38,0)")
    bottom = (F.lit(2) * F.abs(d)).cast("decimal(38,0)")
    # Exact floor division of non-negative integers: subtract the remainder
    # first so the decimal quotient is a whole number and never rounds.
    whole = F.try_divide(top - F.pmod(top, bottom), bottom).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    unit = F.lit(Decimal(1).scaleb(-scale))
    return F.when(d != 0, (signed * unit).cast(f"decimal(18,{scale})"))


def money_ratio(total: Column, count: Column) -> Column:
    """Money divided by a count, rounded half up to cents."""
    return ratio_half_up(total, count, num_scale=2)


def percent(part: Column, whole: Column, *, money: bool = False) -> Column:
    """``part * 100 / whole`` rounded half up to 2 decimals; NULL when whole is 0."""
    return ratio_half_up(part, whole, num_scale=2 if money else 0, multiplier=100)
