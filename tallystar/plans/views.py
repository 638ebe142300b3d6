"""The four analytical views over the star, and their registration for SQL.

Joins are inner equi-joins on the dimension key, so groups without sales do
not appear. The planner picks broadcast or sort-merge joins from the measured
sizes of the dimensions (adaptive execution re-plans at runtime).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import percent, sum_money
from tallystar.operators.calendar import with_calendar
from tallystar.plans.star import Star


def transactions() -> F.Column:
    """Distinct sales. The fact holds one row per sale_id, so a count is exact."""
    return F.count("sale_id").cast("bigint")


def vw_sales_monthly(star: Star) -> DataFrame:
    """Revenue, profit, margin (0 at zero revenue), units, transactions, customers per month."""
    joined = with_calendar(star.fact_sales, "year", "month_number", "month_name", "year_month")
    agg = joined.groupBy("year", "month_number", "month_name", "year_month").agg(
        sum_money("net_revenue").alias("revenue"),
        sum_money("gross_profit").alias("gross_profit"),
        F.sum("net_quantity").cast("bigint").alias("units"),
        transactions().alias("transactions"),
        F.count_distinct("customer_id").alias("active_customers"),
    )
    return agg.select(
        F.col("year").cast("smallint"), F.col("month_number").cast("smallint"), "month_name", "year_month",
        "revenue", "gross_profit",
        percent("gross_profit", "revenue", zero=F.lit(0)).alias("margin_pct"),
        "units", "transactions", "active_customers",
    )


def vw_sales_by_region(star: Star) -> DataFrame:
    """Totals by region name and state; region ids sharing both merge."""
    joined = star.fact_sales.join(star.dim_region, "region_id")
    return joined.groupBy("region", "state").agg(
        sum_money("net_revenue").alias("revenue"),
        sum_money("gross_profit").alias("gross_profit"),
        F.sum("net_quantity").cast("bigint").alias("units"),
        transactions().alias("transactions"),
    )


def vw_sales_by_category(star: Star) -> DataFrame:
    """Totals and unweighted mean discount (percent) by category and subcategory."""
    joined = star.fact_sales.join(star.dim_product.select("product_id", "category", "subcategory"), "product_id")
    agg = joined.groupBy("category", "subcategory").agg(
        sum_money("net_revenue").alias("revenue"),
        sum_money("gross_profit").alias("gross_profit"),
        F.sum("net_quantity").cast("bigint").alias("units"),
        F.sum("discount_pct").alias("_disc_sum"),
        F.count("discount_pct").alias("_disc_n"),
    )
    return agg.select(
        "category", "subcategory", "revenue", "gross_profit", "units",
        percent("_disc_sum", "_disc_n").alias("avg_discount_pct"),
    )


def vw_customer_metrics(star: Star) -> DataFrame:
    """Lifetime revenue, profit, transactions and first/last purchase per customer."""
    per_customer = (
        with_calendar(star.fact_sales, "date")
        .groupBy("customer_id")
        .agg(
            sum_money("net_revenue").alias("lifetime_revenue"),
            sum_money("gross_profit").alias("lifetime_profit"),
            transactions().alias("transactions"),
            F.min("date").alias("first_purchase"),
            F.max("date").alias("last_purchase"),
        )
    )
    return per_customer.join(star.dim_customer, "customer_id").select(
        "customer_id", "customer_name", "segment", "city", "state",
        "lifetime_revenue", "lifetime_profit", "transactions", "first_purchase", "last_purchase",
    )


VIEWS = {
    "vw_sales_monthly": vw_sales_monthly,
    "vw_sales_by_region": vw_sales_by_region,
    "vw_sales_by_category": vw_sales_by_category,
    "vw_customer_metrics": vw_customer_metrics,
}


def register_views(star: Star) -> list[str]:
    """Register the four views as temporary views, replacing earlier ones."""
    for name, build in VIEWS.items():
        build(star).createOrReplaceTempView(name)
    return list(VIEWS)
