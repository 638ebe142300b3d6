"""Headline queries: executive figures, trend, top products, rankings and growth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.money import percent, ratio_decimal, sum_money
from tallystar.operators.calendar import with_calendar
from tallystar.operators.ranking import running_total
from tallystar.plans.star import Star
from tallystar.plans.views import transactions, vw_sales_monthly


def executive_kpis(star: Star) -> DataFrame:
    """One row: revenue, profit, margin %, transactions and average ticket.

    Ratios are null on a zero denominator; an empty fact gives null sums and 0
    transactions.
    """
    agg = star.fact_sales.agg(
        sum_money("net_revenue").alias("revenue"),
        sum_money("gross_profit").alias("gross_profit"),
        transactions().alias("transactions"),
    )
    return agg.select(
        "revenue", "gross_profit",
        percent("gross_profit", "revenue").alias("margin_pct"),
        "transactions",
        ratio_decimal("revenue", "transactions").alias("avg_ticket"),
    )


def monthly_trend(star: Star) -> DataFrame:
    """The monthly view sorted by year and month; months without sales stay absent."""
    return vw_sales_monthly(star).orderBy("year", "month_number")


def top_products(star: Star, k: int = 10) -> DataFrame:
    """The k groups of equal product name and category with the highest revenue."""
    joined = star.fact_sales.join(star.dim_product.select("product_id", "product_name", "category"), "product_id")
    agg = joined.groupBy("product_name", "category").agg(
        sum_money("net_revenue").alias("revenue"),
        sum_money("gross_profit").alias("gross_profit"),
    )
    return agg.orderBy(F.col("revenue").desc_nulls_last(), "product_name", "category").limit(k)


def seller_ranking(star: Star) -> DataFrame:
    """Sellers grouped by name and team, revenue descending, ties by name and team."""
    joined = star.fact_sales.join(star.dim_seller, "seller_id")
    agg = joined.groupBy("seller_name", "seller_team").agg(
        sum_money("net_revenue").alias("revenue"),
        sum_money("gross_profit").alias("gross_profit"),
        transactions().alias("transactions"),
    )
    return agg.orderBy(F.col("revenue").desc_nulls_last(), "seller_name", "seller_team")


def yearly_growth(star: Star) -> DataFrame:
    """Revenue per year with sales and growth % against the previous year present.

    Years are aggregated first; the ordered window then sees one row per year.
    """
    yearly = (
        with_calendar(star.fact_sales, "year")
        .groupBy("year")
        .agg(sum_money("net_revenue").alias("revenue"))
    )
    prev = F.lag("revenue").over(Window.orderBy("year"))
    growth = F.round((F.try_divide(F.col("revenue") * 100, prev) - 100), 2).cast("decimal(12,2)")
    return yearly.select(
        F.col("year").cast("smallint"), "revenue",
        F.when(prev != 0, growth).alias("yoy_growth_pct"),
    ).orderBy("year")


def channel_performance(star: Star) -> DataFrame:
    """Revenue, profit and margin % per channel, best first; margin null at zero revenue."""
    agg = star.fact_sales.groupBy("channel").agg(
        sum_money("net_revenue").alias("revenue"),
        sum_money("gross_profit").alias("gross_profit"),
    )
    return agg.select(
        "channel", "revenue", "gross_profit", percent("gross_profit", "revenue").alias("margin_pct"),
    ).orderBy(F.col("revenue").desc_nulls_last(), "channel")


def standard_reports(star: Star) -> DataFrame:
    """The six reports above in one table: report, position, member, revenue and gross_profit.

    position is a row's place in its report, from 1. Sellers grow with the
    data, so their places come from a spread-out running total.
    """
    best = F.col("revenue").desc_nulls_last()
    in_order = {
        "executive_kpis": (executive_kpis(star), F.lit(None), [best]),
        "monthly_trend": (monthly_trend(star), F.col("year_month"), [F.col("year_month")]),
        "top_products": (top_products(star), F.col("product_name"), [best, F.col("product_name"), F.col("category")]),
        "seller_ranking": (seller_ranking(star), F.col("seller_name"), [best, F.col("seller_name"), F.col("seller_team")]),
        "yearly_growth": (yearly_growth(star).withColumn("gross_profit", F.lit(None)), F.col("year"), [F.col("year")]),
        "channel_performance": (channel_performance(star), F.col("channel"), [best, F.col("channel")]),
    }
    parts = []
    for name, (rows, member, order) in in_order.items():
        if name == "seller_ranking":
            placed = running_total(rows, order, "revenue")
        else:
            placed = rows.withColumn("position", F.row_number().over(Window.orderBy(*order)))
        parts.append(placed.select(
            F.lit(name).alias("report"), F.col("position").cast("int"), member.cast("string").alias("member"),
            F.col("revenue").cast("decimal(24,2)"), F.col("gross_profit").cast("decimal(24,2)")))
    return reduce(DataFrame.unionByName, parts)
