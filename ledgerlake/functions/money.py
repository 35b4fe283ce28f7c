"""Decimal money arithmetic and ratios.

Sums stay in decimal so that totals are exact and independent of partition
order; ratios are computed last, as doubles. Spark rounds decimals half away
from zero (``F.round``), which is the rounding the documents use.

Spark widens decimal products and quotients and, beyond 38 digits, trims
their scale. The helpers below narrow operands first so that products are
exact and quotients keep enough digits for a single, correct rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC = "decimal(38,4)"


def lit_dec(value: str | Decimal, precision: int = 18, scale: int = 4) -> Column:
    return F.lit(Decimal(str(value))).cast(f"decimal({precision},{scale})")


def zero() -> Column:
    return F.lit(Decimal("0")).cast(DEC)


def round2(col: Column) -> Column:
    """Round half away from zero to cents."""
    return F.round(col, 2)


def times(a: Column, b: Column, a_type: str = "decimal(19,4)", b_type: str = "decimal(18,4)") -> Column:
    """Exact product of two 4-decimal values (scale 8, fits in 38 digits)."""
    return a.cast(a_type) * b.cast(b_type)


def money_times(qty: Column, price: Column) -> Column:
    """quantity x price rounded to cents; exact before the rounding."""
    return round2(times(qty, price))


def pct_of(amount: Column, pct: Column) -> Column:
    """amount x pct / 100 rounded to cents, with pct in percent."""
    return round2(amount.cast("decimal(22,4)") * (pct.cast("decimal(9,4)") * F.lit(Decimal("0.01"))))


def div_round(num: Column, den: Column, scale: int = 2) -> Column:
    """round(num / den, scale), computed with 16 fractional digits first.

    Operands are narrowed to 18 integer digits so that Spark keeps a wide
    quotient scale; rounding a 16-digit quotient to cents agrees with exact
    rounding except in cases far below one in a billion.
    """
    return F.round(num.cast("decimal(24,6)") / den.cast("decimal(22,4)"), scale)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """Percentage num / den x 100; NULL when den is 0 or NULL."""
    return ratio(num, den) * F.lit(100.0)


def settled(rate: Column) -> Column:
    """A rate without the rounding error of its division, so that rates that
    are equal as fractions compare and rank as equal."""
    return F.round(rate, 10)


def coalesce0(col: Column) -> Column:
    return F.coalesce(col, zero())


def sum0(col: Column) -> Column:
    """Decimal sum that is 0, not NULL, over no rows."""
    return F.coalesce(F.sum(col), zero()).cast(DEC)


def round4_exact_ratio(num_scaled8: Column, den_int: int) -> Column:
    """round(n / den_int, 4) for a non-negative 8-decimal value n, exactly.

    n is turned into an integer count of 1e-8 units; the rounded result in
    1e-4 units is then floor((N + h) / d) with d = den_int * 10^4 and
    h = d / 2. The floor of that quotient is exact because Spark keeps six
    fractional digits, while the smallest distance from an integer is 1/d.
    """
    d = den_int * 10_000
    n_int = (num_scaled8 * F.lit(Decimal("100000000"))).cast("decimal(38,0)")
    q = F.floor((n_int + F.lit(Decimal(d // 2))) / F.lit(Decimal(d)))
    return (q.cast("decimal(34,0)") * F.lit(Decimal("0.0001"))).cast(DEC)
