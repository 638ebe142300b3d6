"""Cleaning the raw extract into typed transactions with signed money columns.

Order matters: the first row per sale_id in file order is kept before the
cancel filter, so a cancelled first copy removes the sale even when a later
copy is valid. Money is exact decimal arithmetic, unrounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.parse import parse_date, parse_decimal, parse_integer
from tallystar.functions.text import normalize_status, strip_unicode, title_letter_runs
from tallystar.operators.calendar import date_key
from tallystar.operators.dedup import first_per_key, whole_first_per_key
from tallystar.schema import CANCELLED_STATUS, FILE_ORDER, RETURNED_STATUS, TRIMMED_COLUMNS, UNKNOWN

CLEAN_COLUMNS = [
    "sale_id", "sale_date", "customer_id", "customer_name", "customer_segment",
    "city", "state", "region", "region_id", "product_id", "product_name",
    "category", "subcategory", "unit_price", "quantity", "discount_pct",
    "unit_cost", "seller_id", "seller_name", "seller_team", "channel",
    "order_status", "movement_sign", "net_quantity", "gross_revenue",
    "discount_amount", "net_revenue", "total_cost", "gross_profit",
    "row_margin", "date_id",
]


# The clean columns that with_money derives from the others.
DERIVED_COLUMNS = CLEAN_COLUMNS[CLEAN_COLUMNS.index("movement_sign"):]


def kept_rows(raw: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """First row per non-null sale_id in file order; later copies are discarded."""
    return first_per_key(raw, "sale_id", order)


def is_cancelled(status: str = "order_status"):
    """Rows the cancel filter removes: status cancelado (any case, trimmed) or null."""
    s = normalize_status(status)
    return s.isNull() | (s == CANCELLED_STATUS)


def typed_rows(kept: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Parse, trim and derive the money columns of kept rows (cancelled included); ``also`` names further columns to keep."""
    trimmed = {c: strip_unicode(c) for c in TRIMMED_COLUMNS}
    df = kept.withColumns(trimmed).withColumns({
        "state": F.upper("state"),
        "region": title_letter_runs("region"),
        "customer_segment": F.coalesce(F.when(F.col("customer_segment") != "", F.col("customer_segment")), F.lit(UNKNOWN)),
        "sale_date": parse_date("sale_date"),
        "customer_id": parse_integer("customer_id"),
        "product_id": parse_integer("product_id"),
        "seller_id": parse_integer("seller_id"),
        "region_id": parse_integer("region_id"),
        "quantity": parse_integer("quantity", "int"),
        "unit_price": parse_decimal("unit_price", 18, 6),
        "unit_cost": parse_decimal("unit_cost", 18, 6),
        "discount_pct": parse_decimal("discount_pct", 10, 6),
    })
    return with_money(df).select(*CLEAN_COLUMNS, *also)


def with_money(df: DataFrame) -> DataFrame:
    """Parsed rows with the derived columns, which need not be stored with them."""
    sign = F.when(normalize_status("order_status") == RETURNED_STATUS, F.lit(-1)).otherwise(F.lit(1))
    df = df.withColumn("movement_sign", sign.cast("int"))
    df = df.withColumn("net_quantity", (F.col("quantity") * F.col("movement_sign")).cast("int"))
    df = df.withColumns({
        "gross_revenue": (F.col("unit_price") * F.col("net_quantity")).cast("decimal(24,6)"),
        "total_cost": (F.col("unit_cost") * F.col("net_quantity")).cast("decimal(24,6)"),
    })
    df = df.withColumn("discount_amount", (F.col("gross_revenue") * F.col("discount_pct")).cast("decimal(30,12)"))
    df = df.withColumn("net_revenue", (F.col("gross_revenue") - F.col("discount_amount")).cast("decimal(30,12)"))
    df = df.withColumn("gross_profit", (F.col("net_revenue") - F.col("total_cost")).cast("decimal(30,12)"))
    # Narrow both operands so the quotient keeps 14 decimal places before rounding.
    quotient = F.try_divide(F.col("gross_profit").cast("decimal(24,12)"), F.col("net_revenue").cast("decimal(24,12)"))
    margin = F.when(F.col("net_revenue") == 0, F.lit(0)).otherwise(F.round(quotient, 6))
    df = df.withColumn("row_margin", margin.cast("decimal(24,6)"))
    return df.withColumn("date_id", date_key(F.col("sale_date")))


def clean_sales(raw: DataFrame, order: Sequence[str] = FILE_ORDER, whole: bool = False) -> DataFrame:
    """Cleaned transactions: kept rows without cancelled or null-status rows.

    ``whole`` is for callers that store or cache all columns; it moves less data then.
    """
    kept = whole_first_per_key(raw, "sale_id", order) if whole else kept_rows(raw, order)
    return typed_rows(kept.where(~is_cancelled()))
