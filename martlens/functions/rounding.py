"""Rounding rules.

Two rules are in play and they must not be mixed up:

* Row-level values (item revenue, USD amounts, mean review per order, shares)
  are rounded half to even on the scaled double: ``rint(x * 10**n) / 10**n``.
  The multiplication happens in double precision first, so 40.5 * 0.25 = 10.125
  becomes 1012.5 and then 1012, i.e. 10.12.
* Report figures (sums and means over master rows) are rounded half away from
  zero on the *exact* value. Summing doubles would make the last digit depend
  on partitioning, so the inputs, which carry a known number of decimals, are
  turned into integers (cents, tenths, whole days) and summed exactly; means
  are then rounded with integer arithmetic only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of integer units are kept as decimals so that no realistic table size
# can overflow them (a bigint holds only about 9.2e18 cents).
_UNITS = "decimal(38,0)"


def row_round(x: Column, places: int) -> Column:
    """Half-to-even rounding of ``x`` to ``places`` decimals, on the scaled double."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def cents(x: Column, places: int = 2) -> Column:
    """``x`` (a double carrying ``places`` decimals) as an exact integer count of units."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)).cast(_UNITS)


def exact_sum_2dp(x: Column) -> Column:
    """Sum of 2-place doubles, exact; NULL when every input is NULL."""
    return F.sum(cents(x, 2)).cast("double") / F.lit(100.0)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for integer-valued decimals with b > 0.

    Decimal division rounds the quotient to a few places, which can push a value
    just below an integer up onto it, so the remainder is taken off first."""
    return ((a - F.pmod(a, b)) / b).cast(_UNITS)


def _half_away_div(num: Column, den: Column) -> Column:
    """round(num / den) half away from zero, for integer-valued decimals, den > 0."""
    two = F.lit(2).cast(_UNITS)
    q = _floor_div(two * F.abs(num) + den, two * den)
    return F.signum(num).cast(_UNITS) * q


def exact_mean(x: Column, in_places: int, out_places: int) -> Column:
    """Mean of non-null ``x`` (values with ``in_places`` decimals), rounded half away
    from zero to ``out_places`` decimals; NULL when there is no non-null value."""
    total = F.sum(cents(x, in_places))
    n = F.count(x).cast(_UNITS)
    num = total * F.lit(10 ** max(0, out_places - in_places)).cast(_UNITS)
    den = F.when(n > 0, n * F.lit(10 ** max(0, in_places - out_places)).cast(_UNITS))
    q = _half_away_div(num.cast(_UNITS), den.cast(_UNITS))
    return q.cast("double") / F.lit(float(10**out_places))


def exact_ratio_pct(part: Column, whole: Column, out_places: int = 1) -> Column:
    """100 * part / whole rounded half away from zero to ``out_places``; NULL when whole is 0.

    ``part`` and ``whole`` are integer counts (already aggregated)."""
    num = part.cast(_UNITS) * F.lit(100 * 10**out_places).cast(_UNITS)
    den = F.when(whole > 0, whole.cast(_UNITS))
    return _half_away_div(num, den).cast("double") / F.lit(float(10**out_places))
