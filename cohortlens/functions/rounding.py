"""Exact half-up rounding of ratios.

Percentages such as ``100 * active / size`` are rounded in integer
arithmetic, never through a double: rounding the double ``100 * 23 / 4000``
to two places can land on either side of the half.  For whole numbers
``a >= 0`` and ``b > 0`` the half-up rounding of ``a / b`` is
``(2a + b) div 2b``; the sign is applied separately so that halves round away
from zero, as SQL ``ROUND`` does.  Operands are widened to ``decimal(38,0)``
so sums of cents cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _col(c: Column | str | int) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def half_up_quotient(num: Column | str, den: Column | str) -> Column:
    """``round(num / den)`` half away from zero, as ``bigint``.

    Both operands must hold whole numbers.  Null when ``den`` is zero or
    either side is null.
    """
    n = _col(num).cast(WIDE)
    d = _col(den).cast(WIDE)
    two = F.lit(2).cast(WIDE)
    magnitude = F.call_function("div", two * F.abs(n) + F.abs(d), two * F.abs(d))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(d == 0, F.lit(None).cast("bigint")).otherwise(signed)


def half_up_ratio(num: Column | str, den: Column | str, places: int,
                  scale: int = 1) -> Column:
    """``round(scale * num / den, places)`` half up, as ``double``.

    ``num`` and ``den`` hold whole numbers (counts, or money in cents).  Use
    ``scale=100`` for percentages.  Null when ``den`` is zero.
    """
    factor = scale * 10 ** places
    q = half_up_quotient(_col(num).cast(WIDE) * F.lit(factor).cast(WIDE), den)
    return q.cast("double") / F.lit(float(10 ** places))


def half_up_decimal(num_cents: Column | str, den: Column | str) -> Column:
    """``num / den`` for money, rounded half up to cents, as ``decimal(38,2)``.

    ``num_cents`` is an amount in whole cents, ``den`` a count.
    """
    q = half_up_quotient(num_cents, den)
    return (q.cast(WIDE) / F.lit(100)).cast("decimal(38,2)")


def cents(amount: Column | str) -> Column:
    """A money amount (``decimal(*,2)``) as whole cents in ``decimal(38,0)``."""
    return (_col(amount).cast("decimal(38,2)") * F.lit(100)).cast(WIDE)


def money(amount: Column | str) -> Column:
    """Cast a money amount to the result type ``decimal(38,2)``."""
    return _col(amount).cast("decimal(38,2)")
