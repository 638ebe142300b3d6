"""Lenient-to-null parsing of extract text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, fmt: str = DATE_FORMAT) -> Column:
    """A real calendar date written in ``fmt``; null otherwise (2023-02-30 is null)."""
    return F.try_to_date(_col(c), fmt)


def is_decimal_text(c: str | Column) -> Column:
    """True when the text converts to a decimal number (``3.0`` yes, ``2,5`` no)."""
    return _col(c).try_cast("decimal(38,10)").isNotNull()


def parse_integer(c: str | Column, type_name: str = "bigint") -> Column:
    """Integer through a decimal, so ``3.0`` is 3 and ``2.7`` truncates to 2."""
    return _col(c).try_cast("decimal(38,10)").try_cast(type_name)


def parse_decimal(c: str | Column, precision: int = 18, scale: int = 6) -> Column:
    """Exact decimal; null for null or unparseable text."""
    return _col(c).try_cast(f"decimal({precision},{scale})")
