"""Column builders.

Money stays ``decimal(18,2)`` (sums widen to ``decimal(38,2)``) until the very end, so
totals do not depend on row order or partitioning. Rounded figures are rounded half
away from zero on exact values; unrounded ratios divide exact sums as doubles.
Nothing here depends on the session time zone or on ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def month_label(d: Column) -> Column:
    """``yyyy-MM`` label of a date; it sorts chronologically as a string."""
    return F.date_format(d, "yyyy-MM")


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(d: Column) -> Column:
    """Microseconds since the epoch at midnight UTC starting date ``d``."""
    return F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY)


def money(x: Column) -> Column:
    """Round an exact decimal amount half away from zero to cents, returned as double."""
    return F.round(x.cast("decimal(38,2)"), 2).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """Unrounded ``num / den`` as a double; null when either side is null or ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def _as_cents(x: Column) -> Column:
    # Inputs carry at most two decimal places, so scaling by 100 gives an exact integer.
    return (x.cast("decimal(38,2)") * F.lit(100)).cast("decimal(38,0)")


def round2_ratio(num: Column, den: Column, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to 2 places, computed exactly.

    ``num`` and ``den`` are integers or decimals with at most two places. The quotient
    is formed with integer arithmetic (no binary floating point), so the result agrees
    with any engine that rounds the exact value. Null when ``den`` is 0 or null.
    """
    n = _as_cents(num)
    d = _as_cents(den)
    a = F.abs(n) * F.lit(200 * factor) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    q = ((a - a % b) / b).cast("decimal(38,0)")
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, (q.cast("double") * sign) / F.lit(100.0))


def round2_count_ratio(num: Column, den: Column, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to 2 places, for whole-number counts.

    The same exact rounding as ``round2_ratio`` on 64-bit integers, which is cheaper
    than 38-digit decimals; meant for counts and unit sums (far below 10^13), not money.
    """
    n = num.cast("long")
    d = den.cast("long")
    a = F.abs(n) * F.lit(200 * factor) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    q = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(d != 0, (q * F.signum(n) * F.signum(d)) / F.lit(100.0))
