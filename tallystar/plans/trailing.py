"""Sales over moving spans of time: trailing years, and months as later reports knew them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.money import round_money, safe_ratio, sum_money
from tallystar.operators.calendar import date_spine, key_date, month_index
from tallystar.plans.cleaning import is_cancelled, kept_rows, typed_rows
from tallystar.schema import FILE_ORDER


def leaves_year(day: Column) -> Column:
    """The first day whose trailing year no longer holds ``day``.

    A trailing year begins after the same day twelve months earlier, for which
    29 February counts as 28. So 29 February itself stays a day longer.
    """
    later = F.add_months(day, 12)
    return F.when((F.month(day) == 2) & (F.dayofmonth(day) == 29), F.date_add(later, 1)).otherwise(later)


def trailing_year_kpis(fact: DataFrame) -> DataFrame:
    """For every calendar day, the headline figures and customers of the twelve months that end with it.

    Each sale counts from its day until it leaves the trailing year, so a day's
    figures are sums over what has come and gone so far, and no sale is copied
    to the days that it counts for. A customer's days join into spans; one is
    retained while such a span meets an earlier one, moved on by a year. Only the last running
    sum has no groups: it goes over the days of the calendar.
    """
    days = fact.where("date_id is not null").groupBy("customer_id", key_date(F.col("date_id")).alias("date")).agg(
        sum_money("net_revenue").alias("revenue"), sum_money("gross_profit").alias("gross_profit"), F.count(F.lit(1)).alias("transactions"))
    figures = ["revenue", "gross_profit", "transactions"]
    moves = F.array(F.struct("date", *figures), F.struct(leaves_year(F.col("date")).alias("date"), *[(-F.col(c)).alias(c) for c in figures]))
    sales = days.groupBy("date").agg(*[F.sum(c).alias(c) for c in figures]).select(F.inline(moves))

    by_day = Window.partitionBy("customer_id").orderBy("date")
    spans = days.where("customer_id is not null").select("customer_id", "date", F.least(F.lead("date").over(by_day), leaves_year(F.col("date"))).alias("end"))

    def step(date: Column, now: int, before: int) -> Column:
        return F.struct(date.alias("date"), F.lit(now).alias("now"), F.lit(before).alias("before"))

    start, end = F.col("date"), F.col("end")
    steps = F.array(step(start, 1, 0), step(end, -1, 0), step(leaves_year(start), 0, 1), step(leaves_year(end), 0, -1))
    changes = spans.select("customer_id", F.inline(steps)).groupBy("customer_id", "date").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    both = changes.withColumn("both", ((F.sum("now").over(by_day) > 0) & (F.sum("before").over(by_day) > 0)).cast("int"))
    both = both.withColumn("retained", F.col("both") - F.lag("both", 1, 0).over(by_day))
    customers = both.groupBy("date").agg(F.sum("now").alias("active_customers"), F.sum("retained").alias("retained_customers"))

    moved = sales.unionByName(customers, allowMissingColumns=True)
    columns = [*figures, "active_customers", "retained_customers"]
    daily = date_spine(days, "date").join(moved.groupBy("date").agg(*[F.sum(c).alias(c) for c in columns]), "date", "left")
    running = daily.select("date", *[F.coalesce(F.sum(c).over(Window.orderBy("date")), F.lit(0)).alias(c) for c in columns])
    money = [F.col(c).cast("decimal(24,2)").alias(c) for c in figures[:2]]
    return running.where("transactions > 0").select("date", *money, safe_ratio("gross_profit", "revenue").alias("margin"), *columns[2:])


def revenue_as_known(raw: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Each month's sales as reports at the end of that and every later month knew them.

    A sale is known from the delivery of its first copy on. Sales are summed up
    by month of sale and month of delivery, so the running sums hold one row for
    each pair of months.
    """
    clean = typed_rows(kept_rows(raw, order).where(~is_cancelled()), also=["ingested_at"])
    monthly = clean.where("sale_date is not null").groupBy(month_index(F.col("sale_date")).alias("month"), month_index(F.col("ingested_at")).alias("report")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(round_money("net_revenue")), F.lit(0)).alias("r"))
    latest = raw.agg(month_index(F.max("ingested_at"))).scalar()
    reports = monthly.groupBy("month").agg(F.min("report").alias("first"), sum_money("r").alias("total")).withColumn("last", latest)
    rows = reports.select("month", "total", F.explode(F.sequence("first", "last")).alias("report")).join(monthly, ["month", "report"], "left")
    so_far = Window.partitionBy("month").orderBy("report")

    def text(month: str) -> Column:
        return F.format_string("%04d-%02d", F.floor(F.col(month) / 12), F.col(month) % 12 + 1)

    known = rows.select(text("month").alias("sale_month"), text("report").alias("report_month"), F.sum("n").over(so_far).alias("known_transactions"),
                        F.sum("r").over(so_far).cast("decimal(24,2)").alias("known_revenue"), "total")
    return known.withColumn("known_share", safe_ratio("known_revenue", "total")).drop("total")
