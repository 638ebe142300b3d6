"""What changed over time: revenue drivers, sellers' teams, and later versions of sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.money import round_money, sum_money
from tallystar.functions.text import blank_to_null, normalize_status
from tallystar.operators.calendar import key_date, month_index
from tallystar.operators.dedup import first_per_key
from tallystar.plans.cleaning import clean_sales, is_cancelled, typed_rows
from tallystar.plans.periods import calendar_months
from tallystar.plans.quality import quarantine_reason
from tallystar.plans.star import Star
from tallystar.schema import CANCELLED_STATUS, FILE_ORDER, RETURNED_STATUS


def revenue_change_drivers(star: Star) -> DataFrame:
    """Each year's revenue change per category, split into volume, price, new and lost products.

    A year compares with the same calendar months a year earlier. Sales are
    summed up per product and month first, so all later steps work on those.
    Products with no positive quantity on one side count as other effects.
    """
    zero = F.lit(0).cast("decimal(24,2)")
    monthly = star.fact_sales.where("date_id is not null and product_id is not null").groupBy(
        "product_id", month_index(key_date(F.col("date_id"))).alias("month_idx")).agg(
        F.coalesce(F.sum("net_quantity"), F.lit(0)).alias("q"), F.coalesce(sum_money("net_revenue"), zero).alias("r"))
    sides = monthly.select("*", F.explode(F.array(F.lit(0), F.lit(12))).alias("shift")).withColumn("month_idx", F.col("month_idx") + F.col("shift"))
    sides = sides.join(calendar_months(star).select("month_idx", "year"), "month_idx")

    now, before = F.col("shift") == 0, F.col("shift") == 12
    products = sides.groupBy("year", "product_id").agg(
        F.max(now).alias("sold"), F.max(before).alias("sold_before"),
        *[F.coalesce(F.sum(F.when(side, F.col(c))), F.lit(0)).alias(f"{c}{i}") for c in "qr" for i, side in ((1, now), (0, before))])
    change = F.col("r1") - F.col("r0")
    both = F.col("sold") & F.col("sold_before") & (F.col("q0") > 0) & (F.col("q1") > 0)
    volume = F.when(both, (F.col("q1") - F.col("q0")).cast("double") * F.col("r0").cast("double") / F.col("q0"))

    def total(condition, value):
        return F.coalesce(sum_money(F.when(condition, value)), zero)

    by_category = products.join(star.dim_product.select("product_id", "category"), "product_id").groupBy("year", "category").agg(
        sum_money("r1").alias("revenue"), sum_money("r0").alias("revenue_prior_year"),
        F.coalesce(F.sum(volume), F.lit(0.0)).alias("volume_effect"), total(both, change).alias("_both"),
        total(~F.col("sold_before"), change).alias("new_products"), total(~F.col("sold"), change).alias("lost_products"),
        total(F.col("sold") & F.col("sold_before") & ~both, change).alias("other_effect"), F.max("sold_before").alias("_compares"))
    years = by_category.where("_compares").select("year").distinct()
    return by_category.join(years, "year", "left_semi").select(
        "year", "category", "revenue", "revenue_prior_year", "volume_effect", (F.col("_both").cast("double") - F.col("volume_effect")).alias("price_effect"),
        "new_products", "lost_products", "other_effect")


def seller_team_history(clean: DataFrame) -> DataFrame:
    """Each seller's teams with the dates they were valid, and the sales of each period.

    The team of a day is its most frequent one. Sales are summed up per seller
    and day before the windows, which then hold no more rows than days. Days
    without a named team belong to the period they fall in; those before the
    first named team belong to none.
    """
    dated = clean.where("seller_id is not null and sale_date is not null")
    votes = dated.groupBy("seller_id", "sale_date", blank_to_null(F.col("seller_team")).alias("team")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(round_money("net_revenue")).alias("r"))
    best = F.min(F.when(F.col("team").isNotNull(), F.struct((-F.col("n")).alias("order"), "team")))
    days = votes.groupBy("seller_id", "sale_date").agg(best["team"].alias("team"), F.sum("n").alias("n"), F.sum("r").alias("r"))

    by_day = Window.partitionBy("seller_id").orderBy("sale_date")
    previous = F.last("team", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("team").isNotNull() & ~F.col("team").eqNullSafe(F.col("previous"))
    start = F.last(F.when(begins, F.struct(F.col("sale_date").alias("valid_from"), F.col("team").alias("seller_team"))), ignorenulls=True)
    periods = days.withColumn("previous", previous).withColumn("start", start.over(by_day)).where("start is not null").groupBy("seller_id", "start.valid_from", "start.seller_team").agg(
        F.sum("n").alias("transactions"), F.coalesce(sum_money("r"), F.lit(0).cast("decimal(24,2)")).alias("revenue"))
    following = F.lead("valid_from").over(Window.partitionBy("seller_id").orderBy("valid_from"))
    return periods.select("seller_id", "seller_team", "valid_from", F.date_sub(following, 1).alias("valid_to"), "transactions", "revenue")


def latest_version_restatement(raw: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Monthly sales as published, from first versions, beside those from each sale's last valid version.

    Also counts the sales that a later version returned, cancelled or brought
    back. Both versions are chosen per sale_id, so they meet without another
    shuffle.
    """
    def version(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("sale_id", F.struct(
            F.date_format("sale_date", "yyyy-MM").alias("month"), F.coalesce(round_money("net_revenue"), F.lit(0)).alias("revenue"),
            normalize_status("order_status").alias("status"), is_cancelled().alias("cancelled")).alias(name))

    last = typed_rows(first_per_key(raw.where(quarantine_reason().isNull()), "sale_id", order, last=True))
    sales = version(clean_sales(raw, order), "old").join(version(last, "new"), "sale_id", "full")
    published, current = F.col("old").isNotNull(), F.col("new").isNotNull() & ~F.col("new.cancelled")
    returned = (F.col("old.status") != RETURNED_STATUS) & (F.col("new.status") == RETURNED_STATUS)
    cancelled = F.col("new").isNotNull() & (F.col("new.status").isNull() | (F.col("new.status") == CANCELLED_STATUS))

    def side(there, name: str, **counts):
        columns = {"published_transactions": F.lit(False), "latest_transactions": F.lit(False), "became_returned": F.lit(False),
                   "became_cancelled": F.lit(False), "reinstated": F.lit(False)} | counts
        money = {f"{s}_revenue": F.when(F.lit(s == name), F.col(f"{v}.revenue")) for s, v in (("published", "old"), ("latest", "new"))}
        month = F.col("old.month" if name == "published" else "new.month")
        return F.when(there, F.struct(month.alias("month"), *[F.coalesce(c, F.lit(False)).alias(k) for k, c in columns.items()], *[c.alias(k) for k, c in money.items()]))

    rows = sales.select(F.explode(F.array(
        side(published, "published", published_transactions=published, became_returned=returned, became_cancelled=cancelled),
        side(current, "latest", latest_transactions=current, reinstated=~published))).alias("s")).where("s is not null").select("s.*")
    count, money = F.count_if, lambda c: F.coalesce(sum_money(c), F.lit(0).cast("decimal(24,2)")).alias(c)
    return rows.groupBy("month").agg(
        *[count(F.col(c)).alias(c) for c in ("published_transactions", "latest_transactions")], money("published_revenue"), money("latest_revenue"),
        *[count(F.col(c)).alias(c) for c in ("became_returned", "became_cancelled", "reinstated")])
