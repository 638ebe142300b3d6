"""Period-over-period measures over the calendar.

Periods come from the calendar dimension, so months without sales still
exist and carry running totals. A comparison maps each period to the dates it
compares with (a shifted join on an integer month index or on a shifted
date), aggregates the fact for those dates, and outer-joins the result to the
current values. The fact is aggregated to (group, month) first, so every join
after that works on a table of months, not of sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.labels import percent_label, points_label
from tallystar.functions.money import blank_aware_difference, relative_change, safe_ratio
from tallystar.operators.calendar import month_index
from tallystar.plans.star import Star


def calendar_months(star: Star) -> DataFrame:
    """One row per calendar month of the calendar dimension, with its month index."""
    return star.dim_date.groupBy("year", "quarter", "month_number", "year_month").agg(
        F.min("date").alias("first_date")
    ).select(
        F.col("year").cast("smallint"), "quarter", F.col("month_number").cast("smallint"), "year_month",
        month_index(F.col("first_date")).alias("month_idx"),
    )


def monthly_totals(star: Star, by: Sequence[str] = (), dims: Sequence[str] = ()) -> DataFrame:
    """Revenue, profit, transactions and rows per (by..., month_idx) from the fact.

    ``dims`` names dimension tables to join for the ``by`` attributes.
    """
    fact = star.fact_sales
    for d in dims:
        table = getattr(star, d)
        key = table.columns[0]
        fact = fact.join(table.select(key, *[c for c in by if c in table.columns]), key)
    with_month = fact.withColumn(
        "month_idx", (F.floor(F.col("date_id") / 10000) * 12 + F.floor(F.col("date_id") / 100) % 100 - 1).cast("int")
    )
    return with_month.groupBy(*by, "month_idx").agg(
        F.sum("net_revenue").alias("revenue"),
        F.sum("gross_profit").alias("profit"),
        F.count("sale_id").alias("transactions"),
    )


def _shifted(totals: DataFrame, months: DataFrame, shift: int, by: Sequence[str] = ()) -> DataFrame:
    """Totals of the month ``shift`` months before each calendar month, keyed by the calendar month."""
    return totals.select(
        *by, (F.col("month_idx") + shift).alias("month_idx"),
        F.col("revenue").alias("p_revenue"), F.col("profit").alias("p_profit"),
        F.col("transactions").alias("p_transactions"),
    ).join(months.select("month_idx"), "month_idx")


def _compare_monthly(star: Star, shift: int) -> DataFrame:
    months = calendar_months(star)
    totals = monthly_totals(star)
    prior = _shifted(totals, months, shift)
    return months.join(totals, "month_idx", "left").join(prior, "month_idx", "left")


def revenue_ytd_monthly(star: Star) -> DataFrame:
    """Monthly revenue and year-to-date revenue carried through months without sales."""
    df = calendar_months(star).join(monthly_totals(star), "month_idx", "left")
    w = Window.partitionBy("year").orderBy("month_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.select(
        "year", "month_number", "year_month",
        F.col("revenue").cast("decimal(24,2)").alias("revenue"),
        F.sum("revenue").over(w).cast("decimal(24,2)").alias("revenue_ytd"),
    )
    return out.where(F.col("revenue").isNotNull() | F.col("revenue_ytd").isNotNull())


def revenue_yoy_monthly(star: Star) -> DataFrame:
    """Monthly revenue against the whole month a year earlier."""
    df = _compare_monthly(star, 12)
    out = df.select(
        "year_month",
        F.col("revenue").cast("decimal(24,2)").alias("revenue"),
        F.col("p_revenue").cast("decimal(24,2)").alias("revenue_prior_year"),
        relative_change("revenue", "p_revenue").alias("revenue_yoy"),
    )
    return out.where(F.col("revenue").isNotNull() | F.col("revenue_prior_year").isNotNull() | F.col("revenue_yoy").isNotNull())


def revenue_mom_monthly(star: Star) -> DataFrame:
    """Monthly revenue against the whole previous calendar month."""
    df = _compare_monthly(star, 1)
    out = df.select(
        "year_month",
        F.col("revenue").cast("decimal(24,2)").alias("revenue"),
        F.col("p_revenue").cast("decimal(24,2)").alias("revenue_prior_month"),
        relative_change("revenue", "p_revenue").alias("revenue_mom"),
    )
    return out.where(F.col("revenue").isNotNull() | F.col("revenue_prior_month").isNotNull() | F.col("revenue_mom").isNotNull())


def profit_margin_yoy_monthly(star: Star) -> DataFrame:
    """Monthly profit (change as a ratio) and margin (change as a difference) against a year earlier."""
    df = _compare_monthly(star, 12)
    out = df.select(
        "year_month",
        F.col("profit").cast("decimal(24,2)").alias("profit"),
        F.col("p_profit").cast("decimal(24,2)").alias("profit_prior_year"),
        relative_change("profit", "p_profit").alias("profit_yoy"),
        safe_ratio("profit", "revenue").alias("margin"),
        safe_ratio("p_profit", "p_revenue").alias("margin_prior_year"),
    ).withColumn("margin_yoy", blank_aware_difference("margin", "margin_prior_year"))
    cols = ["profit", "profit_prior_year", "profit_yoy", "margin", "margin_prior_year", "margin_yoy"]
    return out.where(F.greatest(*[F.col(c).isNotNull() for c in cols]))


def transactions_yoy_monthly(star: Star) -> DataFrame:
    """Monthly transaction counts against the whole month a year earlier."""
    df = _compare_monthly(star, 12)
    out = df.select(
        "year_month",
        F.col("transactions").cast("bigint").alias("transactions"),
        F.col("p_transactions").cast("bigint").alias("transactions_prior_year"),
        relative_change("transactions", "p_transactions").alias("transactions_yoy"),
    )
    return out.where(
        F.col("transactions").isNotNull() | F.col("transactions_prior_year").isNotNull() | F.col("transactions_yoy").isNotNull()
    )


def revenue_yoy_daily(star: Star) -> DataFrame:
    """Daily revenue against the same day a year earlier (month ends clamp: 29 Feb → 28 Feb)."""
    dates = star.dim_date.select("date_id", "date")
    daily = star.fact_sales.groupBy("date_id").agg(F.sum("net_revenue").alias("revenue"))
    daily = daily.join(dates, "date_id").select("date", "revenue")
    prior = daily.select(F.col("date").alias("prior_date"), F.col("revenue").alias("p_revenue"))
    df = (
        dates.select("date", F.add_months("date", -12).alias("prior_date"))
        .join(daily, "date", "left")
        .join(prior, "prior_date", "left")
    )
    out = df.select(
        "date",
        F.col("revenue").cast("decimal(24,2)").alias("revenue"),
        F.col("p_revenue").cast("decimal(24,2)").alias("revenue_prior_year"),
        relative_change("revenue", "p_revenue").alias("revenue_yoy"),
    )
    return out.where(F.col("revenue").isNotNull() | F.col("revenue_prior_year").isNotNull() | F.col("revenue_yoy").isNotNull())


def yoy_by_region_quarter(star: Star) -> DataFrame:
    """Quarterly revenue per region name against the same calendar months a year earlier."""
    months = calendar_months(star)
    totals = monthly_totals(star, by=["region"], dims=["dim_region"])
    current = totals.join(months, "month_idx").groupBy("region", "year", "quarter").agg(
        F.sum("revenue").alias("revenue"))
    prior = (
        totals.select("region", (F.col("month_idx") + 12).alias("month_idx"), "revenue")
        .join(months, "month_idx")
        .groupBy("region", "year", "quarter").agg(F.sum("revenue").alias("p_revenue"))
    )
    df = current.join(prior, ["region", "year", "quarter"], "full")
    out = df.select(
        "region", F.col("year").cast("smallint"), "quarter",
        F.col("revenue").cast("decimal(24,2)").alias("revenue"),
        F.col("p_revenue").cast("decimal(24,2)").alias("revenue_prior_year"),
        relative_change("revenue", "p_revenue").alias("revenue_yoy"),
    )
    return out.where(F.col("revenue").isNotNull() | F.col("revenue_prior_year").isNotNull() | F.col("revenue_yoy").isNotNull())


def yoy_kpi_labels(star: Star) -> DataFrame:
    """Card labels of the four monthly year-over-year changes."""
    df = _compare_monthly(star, 12)
    values = df.select(
        "year_month",
        relative_change("revenue", "p_revenue").alias("revenue_yoy"),
        relative_change("profit", "p_profit").alias("profit_yoy"),
        blank_aware_difference(safe_ratio("profit", "revenue"), safe_ratio("p_profit", "p_revenue")).alias("margin_yoy"),
        relative_change("transactions", "p_transactions").alias("transactions_yoy"),
        (F.col("revenue").isNotNull() | F.col("p_revenue").isNotNull() | F.col("profit").isNotNull()
         | F.col("p_profit").isNotNull() | F.col("transactions").isNotNull() | F.col("p_transactions").isNotNull()).alias("_present"),
    )
    return values.where("_present").select(
        "year_month",
        percent_label("revenue_yoy").alias("revenue_yoy_label"),
        percent_label("profit_yoy").alias("profit_yoy_label"),
        points_label("margin_yoy").alias("margin_yoy_label"),
        percent_label("transactions_yoy").alias("transactions_yoy_label"),
    )


def overview_kpi_cards(star: Star) -> DataFrame:
    """Per calendar year: revenue, profit, margin and transactions with year-over-year values and labels.

    A year compares with the whole months twelve months before each of its
    calendar months, so a year cut short compares with the same months only.
    """
    months = calendar_months(star)
    totals = monthly_totals(star)
    current = months.join(totals, "month_idx").groupBy("year").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"), F.sum("transactions").alias("transactions"))
    prior = _shifted(totals, months, 12).join(months.select("month_idx", "year"), "month_idx").groupBy("year").agg(
        F.sum("p_revenue").alias("p_revenue"), F.sum("p_profit").alias("p_profit"),
        F.sum("p_transactions").alias("p_transactions"))
    df = current.join(prior, "year", "full")
    out = df.select(
        F.col("year").cast("smallint"),
        F.col("revenue").cast("decimal(24,2)").alias("revenue"),
        relative_change("revenue", "p_revenue").alias("revenue_yoy"),
        F.col("profit").cast("decimal(24,2)").alias("gross_profit"),
        relative_change("profit", "p_profit").alias("profit_yoy"),
        safe_ratio("profit", "revenue").alias("margin"),
        blank_aware_difference(safe_ratio("profit", "revenue"), safe_ratio("p_profit", "p_revenue")).alias("margin_yoy"),
        F.col("transactions").cast("bigint").alias("transactions"),
        relative_change("transactions", "p_transactions").alias("transactions_yoy"),
    )
    return out.select(
        "year", "revenue", "revenue_yoy", percent_label("revenue_yoy").alias("revenue_label"),
        "gross_profit", "profit_yoy", percent_label("profit_yoy").alias("profit_label"),
        "margin", "margin_yoy", points_label("margin_yoy").alias("margin_label"),
        "transactions", "transactions_yoy", percent_label("transactions_yoy").alias("transactions_label"),
    )
