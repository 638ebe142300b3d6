"""Report datasets: measure tables, breakdowns, rankings, cohorts and statistics.

Breakdowns over several attributes unpivot each fact row into one
(dimension, member) row per attribute and aggregate once, so one scan and one
shuffle serve every dimension of a page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.money import exact_mean, safe_ratio
from tallystar.functions.text import normalize_status
from tallystar.operators.calendar import key_date, with_calendar
from tallystar.operators.ranking import running_total, top_k_per_group
from tallystar.plans.star import Star
from tallystar.plans.views import transactions
from tallystar.schema import RETURNED_STATUS


def wide_fact(star: Star, dims: list[str]) -> DataFrame:
    """The fact joined to the named dimensions; dimension columns keep their names,
    except ``state`` of dim_region, which stays ``state``, and dim_customer's,
    which becomes ``customer_state``."""
    fact = star.fact_sales
    for d in dims:
        table = getattr(star, d)
        if d == "dim_customer":
            table = table.withColumnRenamed("state", "customer_state")
        fact = fact.join(table, table.columns[0])
    return fact


def core_measures_monthly(star: Star) -> DataFrame:
    """The eleven base measures per year_month and product category, unrounded."""
    df = with_calendar(star.fact_sales, "year_month").join(
        star.dim_product.select("product_id", "category"), "product_id")
    agg = df.groupBy("year_month", "category").agg(
        F.sum("net_revenue").cast("decimal(24,2)").alias("revenue"),
        F.sum("gross_revenue").cast("decimal(24,2)").alias("gross_revenue_total"),
        F.sum("gross_profit").cast("decimal(24,2)").alias("gross_profit_total"),
        F.sum("total_cost").cast("decimal(24,2)").alias("cost_total"),
        F.sum("net_quantity").cast("bigint").alias("units_sold"),
        transactions().alias("transactions"),
        F.count_distinct("customer_id").alias("active_customers"),
        exact_mean("discount_pct").alias("avg_discount"),
    )
    return agg.select(
        "year_month", "category", "revenue", "gross_revenue_total", "gross_profit_total", "cost_total",
        "units_sold", "transactions", "active_customers",
        safe_ratio("revenue", "transactions").alias("avg_ticket"),
        safe_ratio("gross_profit_total", "revenue").alias("margin"),
        "avg_discount",
        safe_ratio("revenue", "active_customers").alias("revenue_per_customer"),
    )


def _breakdown(star: Star, members: dict[str, tuple[str | None, str]], with_kpis: bool) -> DataFrame:
    """Totals per (dimension, member); a dimension's rows are those that join its table.

    Every needed dimension is left-joined once with a presence flag, each fact
    row is unpivoted into one (dimension, member) row per dimension it joins,
    and one aggregate serves all dimensions.
    """
    fact = star.fact_sales
    for table in sorted({t for t, _ in members.values() if t}):
        dim = getattr(star, table)
        key = dim.columns[0]
        cols = sorted({c for t, c in members.values() if t == table and c != key})
        fact = fact.join(dim.select(key, *[F.col(c).alias(f"{table}.{c}") for c in cols],
                                    F.lit(True).alias(f"_has_{table}")), key, "left")
    entries = []
    for name, (table, col) in members.items():
        value = F.col(col) if table is None or col == getattr(star, table).columns[0] else F.col(f"`{table}.{col}`")
        present = F.lit(True) if table is None else F.col(f"_has_{table}").isNotNull()
        entries.append(F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("member"), present.alias("present")))
    stacked = fact.select(F.explode(F.array(*entries)).alias("_m"), "net_revenue", "gross_profit", "sale_id").where(
        "_m.present").select("_m.dimension", "_m.member", "net_revenue", "gross_profit", "sale_id")
    aggs = [
        F.sum("net_revenue").cast("decimal(24,2)").alias("revenue"),
        F.sum("gross_profit").cast("decimal(24,2)").alias("gross_profit"),
    ]
    if with_kpis:
        aggs.append(transactions().alias("transactions"))
    agg = stacked.groupBy("dimension", "member").agg(*aggs)
    if not with_kpis:
        return agg
    return agg.select("dimension", "member", "revenue", "gross_profit",
                      safe_ratio("gross_profit", "revenue").alias("margin"), "transactions")


def overview_breakdowns(star: Star) -> DataFrame:
    """Revenue, profit, margin and transactions by month, product, category, region and seller."""
    return _breakdown(star, {
        "month": ("dim_date", "year_month"), "product": ("dim_product", "product_name"),
        "category": ("dim_product", "category"), "region": ("dim_region", "region"),
        "seller": ("dim_seller", "seller_name"),
    }, with_kpis=True)


def sales_breakdowns(star: Star) -> DataFrame:
    """Revenue and profit by region, state, category, channel and month."""
    return _breakdown(star, {
        "region": ("dim_region", "region"), "state": ("dim_region", "state"), "category": ("dim_product", "category"),
        "channel": (None, "channel"), "month": ("dim_date", "year_month"),
    }, with_kpis=False)


def customer_product_performance(star: Star) -> DataFrame:
    """Revenue, profit, margin and transactions by customer, segment, product and month."""
    return _breakdown(star, {
        "customer": ("dim_customer", "customer_id"), "segment": ("dim_customer", "segment"),
        "product": ("dim_product", "product_id"), "month": ("dim_date", "year_month"),
    }, with_kpis=True)


def discount_vs_revenue(star: Star) -> DataFrame:
    """Revenue and transactions at each discount rate."""
    return star.fact_sales.groupBy("discount_pct").agg(
        F.sum("net_revenue").cast("decimal(24,2)").alias("revenue"), transactions().alias("transactions"))


def price_vs_profit(star: Star) -> DataFrame:
    """Mean unit price (each row weighs the same), profit and units per product."""
    per_product = star.fact_sales.groupBy("product_id").agg(
        exact_mean("unit_price").alias("avg_unit_price"),
        F.sum("gross_profit").cast("decimal(24,2)").alias("gross_profit"),
        F.sum("net_quantity").cast("bigint").alias("units"),
    )
    return per_product.join(star.dim_product.select("product_id", "product_name", "category"), "product_id").select(
        "product_id", "product_name", "category", "avg_unit_price", "gross_profit", "units")


def sales_cube_rollup(star: Star) -> DataFrame:
    """Revenue, profit and transactions by region > category > year with every subtotal.

    ``level`` counts rolled-up columns (0 = finest, 3 = grand total).
    """
    df = wide_fact(star, ["dim_region", "dim_product", "dim_date"])
    agg = df.rollup("region", "category", "year").agg(
        F.sum("net_revenue").cast("decimal(24,2)").alias("revenue"),
        F.sum("gross_profit").cast("decimal(24,2)").alias("gross_profit"),
        transactions().alias("transactions"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return agg.select(level.cast("int").alias("level"), "region", "category", F.col("year").cast("smallint"),
                      "revenue", "gross_profit", "transactions")


def top_products_per_category(star: Star, k: int = 5) -> DataFrame:
    """The k products with the highest revenue in each category, ranked 1..k (ties by product_id)."""
    per_product = star.fact_sales.groupBy("product_id").agg(
        F.sum("net_revenue").cast("decimal(24,2)").alias("revenue"),
        F.sum("gross_profit").cast("decimal(24,2)").alias("gross_profit"),
    ).join(star.dim_product.select("product_id", "product_name", "category"), "product_id")
    ranked = top_k_per_group(per_product, ["category"], [F.col("revenue").desc_nulls_last(), F.col("product_id")], k)
    return ranked.select("category", F.col("rank").cast("int"), "product_id", "product_name", "revenue", "gross_profit")


def seller_rank_within_team(star: Star) -> DataFrame:
    """Each seller's revenue, share of the team's revenue and competition rank in the team."""
    per_seller = star.fact_sales.groupBy("seller_id").agg(
        F.sum("net_revenue").cast("decimal(24,2)").alias("revenue")
    ).join(star.dim_seller, "seller_id")
    team = Window.partitionBy("seller_team")
    ranked = per_seller.withColumns({
        "team_share": safe_ratio(F.col("revenue"), F.sum("revenue").over(team)),
        "rank_in_team": F.rank().over(team.orderBy(F.col("revenue").desc_nulls_last())).cast("int"),
    })
    return ranked.select("seller_id", "seller_name", "seller_team", "revenue", "team_share", "rank_in_team")


def return_rate_by_product(star: Star) -> DataFrame:
    """Sold against returned units and rows per product."""
    is_return = normalize_status("order_status") == RETURNED_STATUS
    per_product = star.fact_sales.groupBy("product_id").agg(
        F.count_if(~is_return).alias("sale_rows"),
        F.count_if(is_return).alias("return_rows"),
        F.coalesce(F.sum(F.when(~is_return, F.col("quantity"))), F.lit(0)).cast("bigint").alias("sold_units"),
        F.coalesce(F.sum(F.when(is_return, F.col("quantity"))), F.lit(0)).cast("bigint").alias("returned_units"),
    )
    return per_product.join(star.dim_product.select("product_id", "product_name", "category"), "product_id").select(
        "product_id", "product_name", "category", "sale_rows", "return_rows", "sold_units", "returned_units",
        safe_ratio("returned_units", "sold_units").alias("return_rate"),
    )


def _customer_months(star: Star) -> DataFrame:
    """Each customer's revenue and transactions per month, and the number of the customer's first month.

    Months come from the date key. Sales are summed up before customers are
    gathered, so a customer with a large share of all sales is a few rows.
    """
    year, month = F.floor(F.col("date_id") / 10000), F.floor(F.col("date_id") / 100) % 100
    sums = star.fact_sales.where(F.col("customer_id").isNotNull() & F.col("date_id").isNotNull()).groupBy(
        "customer_id", (year * 12 + month - 1).cast("int").alias("month_idx")).agg(
        F.sum("net_revenue").alias("revenue"), transactions().alias("transactions"))
    return sums.withColumn("first_idx", F.min("month_idx").over(Window.partitionBy("customer_id")))


def _month_label(idx: str) -> F.Column:
    """A month number as yyyy-MM."""
    return F.format_string("%04d-%02d", (F.col(idx) / 12).cast("int"), F.col(idx) % 12 + 1)


def customer_cohort_revenue(star: Star) -> DataFrame:
    """Revenue, customers and transactions by first-purchase month and months since it."""
    return _customer_months(star).groupBy(
        _month_label("first_idx").alias("cohort"), (F.col("month_idx") - F.col("first_idx")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").cast("decimal(24,2)").alias("revenue"),
        F.sum("transactions").alias("transactions"),
    )


def new_vs_returning_monthly(star: Star) -> DataFrame:
    """Per month: new and returning customers and the revenue of each group."""
    is_new = F.col("month_idx") == F.col("first_idx")
    return _customer_months(star).groupBy(_month_label("month_idx").alias("year_month")).agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        F.sum(F.when(is_new, F.col("revenue"))).cast("decimal(24,2)").alias("new_revenue"),
        F.sum(F.when(~is_new, F.col("revenue"))).cast("decimal(24,2)").alias("returning_revenue"),
    )


def product_revenue_pareto(star: Star) -> DataFrame:
    """Products by revenue descending with position, cumulative revenue and cumulative share."""
    per_product = star.fact_sales.groupBy("product_id").agg(F.sum("net_revenue").cast("decimal(24,2)").alias("revenue"))
    ordered = running_total(per_product, [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], "revenue",
                            total_col="cumulative_revenue", grand_col="_total")
    return ordered.select(
        "product_id", "position", "revenue",
        F.col("cumulative_revenue").cast("decimal(24,2)").alias("cumulative_revenue"),
        safe_ratio("cumulative_revenue", "_total").alias("cumulative_share"),
    )


def weekday_sales_profile(star: Star) -> DataFrame:
    """Revenue and transactions per weekday, normalised by the number of such calendar days."""
    days = star.dim_date.groupBy("weekday_number", "weekday_name", "is_weekend").agg(F.count(F.lit(1)).alias("days"))
    sales = with_calendar(star.fact_sales, "weekday_number").groupBy("weekday_number").agg(
        F.sum("net_revenue").alias("revenue"), transactions().alias("transactions"))
    df = days.join(sales, "weekday_number", "left")
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(24,2)")
    return df.select(
        F.col("weekday_number").cast("smallint"), "weekday_name", "is_weekend", "days",
        revenue.alias("revenue"), F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        (revenue.cast("double") / F.col("days")).alias("revenue_per_day"),
    )


def approx_active_customers_monthly(star: Star, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct customers per month from a mergeable HyperLogLog sketch.

    ``lg_config_k`` 16 keeps the relative standard error near 0.4% with a
    sketch of about 64 KiB per month.
    """
    return monthly_customer_sketches(star, lg_config_k).select(
        "year_month", F.hll_sketch_estimate("sketch").cast("double").alias("active_customers_est"))


def monthly_customer_sketches(star: Star, lg_config_k: int = 16) -> DataFrame:
    """One HyperLogLog sketch of customer ids per month; merge them with ``hll_union_agg``."""
    df = with_calendar(star.fact_sales, "year", "quarter", "year_month")
    return df.groupBy("year", "quarter", "year_month").agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch"))


def approx_ticket_quantiles_by_category(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of row net revenue per category (rank error at most n / accuracy)."""
    df = star.fact_sales.join(star.dim_product.select("product_id", "category"), "product_id")
    agg = df.groupBy("category").agg(
        F.count("net_revenue").alias("n"),
        F.percentile_approx("net_revenue", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select("category", "n", *[F.col("_q")[i].cast("decimal(14,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def discount_units_regression(star: Star) -> DataFrame:
    """Ordinary least squares of quantity on discount rate per subcategory (sale rows only)."""
    is_return = normalize_status("order_status") == RETURNED_STATUS
    df = star.fact_sales.where(~is_return).join(star.dim_product.select("product_id", "subcategory"), "product_id")
    y, x = F.col("quantity").cast("double"), F.col("discount_pct").cast("double")
    agg = df.where(y.isNotNull() & x.isNotNull()).groupBy("subcategory").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        F.regr_r2(y, x).alias("r2"),
        F.avg(y).alias("_mean_y"),
        F.var_pop(x).alias("_var_x"),
    )
    varies = F.col("_var_x") > 0
    return agg.select(
        "subcategory", "n",
        F.when(varies, F.col("_intercept")).otherwise(F.col("_mean_y")).alias("intercept"),
        F.when(varies, F.col("slope")).alias("slope"),
        F.when(varies, F.col("r2")).alias("r2"),
    )


def match_returns_to_sales(fact: DataFrame) -> DataFrame:
    """Each return with the latest sale of the same product to the same customer up to its day.

    Only the last sale of a day can match, so sales are first cut down to one
    for each customer, product and day; a customer with very many sales is then
    no more rows than days. Returns without such a sale keep their row.
    """
    key = ["customer_id", "product_id", "date_id"]
    is_return = F.coalesce(normalize_status("order_status") == RETURNED_STATUS, F.lit(False))
    days = fact.dropna(subset=key).groupBy(*key).agg(F.max(F.when(~is_return, F.struct("sale_id", "quantity"))).alias("_sale"))
    sale = F.when(F.col("_sale").isNotNull(), F.struct(F.col("date_id").alias("day"), "_sale.*"))
    latest = F.last(sale, ignorenulls=True).over(Window.partitionBy("customer_id", "product_id").orderBy("date_id"))
    return fact.where(is_return).join(days.select(*key, latest.alias("_match")), key, "left").select(
        "sale_id", "quantity", F.col("_match.sale_id").alias("matched_sale_id"), F.col("_match.quantity").alias("matched_quantity"),
        F.datediff(key_date(F.col("date_id")), key_date(F.col("_match.day"))).alias("days_between"))
