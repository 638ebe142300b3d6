"""Exact money arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_money(c: str | Column, places: int = 2, precision: int = 14) -> Column:
    """Round half away from zero to ``places`` and fix the decimal type."""
    return F.round(_col(c), places).cast(f"decimal({precision},{places})")


def sum_money(c: str | Column, places: int = 2) -> Column:
    """Sum of a money column as decimal(24, places)."""
    return F.sum(_col(c)).cast(f"decimal(24,{places})")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when den is null or zero."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, F.try_divide(n.cast("double"), d.cast("double")))


def percent(num: str | Column, den: str | Column, zero: Column | None = None) -> Column:
    """num / den * 100 rounded half away from zero to 2 places, as decimal(12,2).

    Exact decimal division; ``zero`` is the value when den is 0 (null by default).
    """
    n, d = _col(num), _col(den)
    value = F.round(F.try_divide(n * 100, d), 2).cast("decimal(12,2)")
    if zero is None:
        return F.when(d != 0, value)
    return F.when(d == 0, zero.cast("decimal(12,2)")).otherwise(value)


def ratio_decimal(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """num / den rounded half away from zero, null when den is 0, as decimal(24, places)."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, F.round(F.try_divide(n, d), places).cast(f"decimal(24,{places})"))


def relative_change(current: str | Column, prior: str | Column) -> Column:
    """(current - prior) / prior as a double; a null current counts as 0.

    Null when the prior value is null or zero; a negative base flips the sign.
    """
    c, p = _col(current), _col(prior)
    return F.when(p != 0, (F.coalesce(c, F.lit(0)).cast("double") - p.cast("double")) / p.cast("double"))


def blank_aware_difference(a: str | Column, b: str | Column) -> Column:
    """a - b where one null operand counts as 0 and two nulls give null."""
    x, y = _col(a), _col(b)
    return F.when(x.isNotNull() | y.isNotNull(), F.coalesce(x, F.lit(0.0)) - F.coalesce(y, F.lit(0.0)))


def exact_mean(c: str | Column) -> Column:
    """Mean of a decimal column as a double, from its exact sum.

    The decimal sum is exact and converted to double once before dividing
    by the count, so the result does not depend on the order rows are added.
    """
    col = _col(c)
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))
