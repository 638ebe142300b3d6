"""The measure catalog: named aggregates that can be evaluated for any grouping.

A measure is built from base aggregates of the fact (sums and counts) and a
final expression over them, so several measures share one aggregation and
ratios are ratios of sums, never means of row ratios. Values are unrounded
beyond the fact's two places; ratios are fractions, null on a zero base.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import exact_mean, safe_ratio
from tallystar.operators.calendar import with_calendar

# Base aggregates, by internal name.
BASE_AGGREGATES = {
    "_revenue": lambda: F.sum("net_revenue"),
    "_gross": lambda: F.sum("gross_revenue"),
    "_profit": lambda: F.sum("gross_profit"),
    "_cost": lambda: F.sum("total_cost"),
    "_units": lambda: F.sum("net_quantity"),
    "_transactions": lambda: F.count("sale_id"),
    "_customers": lambda: F.count_distinct("customer_id"),
    "_discount": lambda: exact_mean("discount_pct"),
}

# Measure name -> (base aggregates it needs, final expression over them).
MEASURES: dict[str, tuple[list[str], Callable[[], Column]]] = {
    "revenue": (["_revenue"], lambda: F.col("_revenue").cast("decimal(24,2)")),
    "gross_revenue_total": (["_gross"], lambda: F.col("_gross").cast("decimal(24,2)")),
    "gross_profit_total": (["_profit"], lambda: F.col("_profit").cast("decimal(24,2)")),
    "cost_total": (["_cost"], lambda: F.col("_cost").cast("decimal(24,2)")),
    "units_sold": (["_units"], lambda: F.col("_units").cast("bigint")),
    "transactions": (["_transactions"], lambda: F.col("_transactions").cast("bigint")),
    "active_customers": (["_customers"], lambda: F.col("_customers").cast("bigint")),
    "avg_ticket": (["_revenue", "_transactions"], lambda: safe_ratio("_revenue", "_transactions")),
    "margin": (["_profit", "_revenue"], lambda: safe_ratio("_profit", "_revenue")),
    "avg_discount": (["_discount"], lambda: F.col("_discount")),
    "revenue_per_customer": (["_revenue", "_customers"], lambda: safe_ratio("_revenue", "_customers")),
}


def evaluate(df: DataFrame, by: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Evaluate measures ``names`` over fact rows ``df`` grouped by ``by``.

    Transactions count fact rows: the fact holds one row per sale_id.
    """
    unknown = [n for n in names if n not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}")
    needed = sorted({b for n in names for b in MEASURES[n][0]})
    agg = df.groupBy(*by).agg(*[BASE_AGGREGATES[b]().alias(b) for b in needed])
    return agg.select(*by, *[MEASURES[n][1]().alias(n) for n in names])


def measure_by_month(star, name: str) -> DataFrame:
    """One measure per calendar month with fact rows."""
    df = with_calendar(star.fact_sales, "year_month")
    return evaluate(df, ["year_month"], [name])
