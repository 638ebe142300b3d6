"""Report requests: validation, and evaluation of their measures over the star.

A request names measures, group-by attributes (``table.column``), filters
(attribute in values) and a period grain. All requests are answered by one
plan: sales are summed up to the attributes and periods that requests name, each
such cell looks up the requests whose filters it passes in an index of values,
and one aggregate computes every base measure. Requests that ask the same are
evaluated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.labels import percent_label, points_label
from tallystar.functions.money import blank_aware_difference, relative_change, safe_ratio
from tallystar.plans.star import Star
from tallystar.schema import STAR_SCHEMAS

BASE_MEASURES = [
    "revenue", "gross_revenue_total", "gross_profit_total", "cost_total", "units_sold", "transactions",
    "active_customers", "avg_ticket", "margin", "avg_discount", "revenue_per_customer",
]
TIME_MEASURES = [
    "revenue_ytd", "revenue_prior_year", "revenue_yoy", "revenue_prior_month", "revenue_mom",
    "profit_prior_year", "profit_yoy", "margin_prior_year", "margin_yoy", "transactions_prior_year",
    "transactions_yoy",
]
KNOWN_MEASURES = BASE_MEASURES + TIME_MEASURES
GRAINS = ["day", "month", "quarter", "year"]
DIMENSIONS = ["dim_customer", "dim_product", "dim_seller", "dim_region", "dim_date"]
KNOWN_ATTRIBUTES = [f"{t}.{f.name}" for t in DIMENSIONS for f in STAR_SCHEMAS[t].fields] + [
    "fact_sales.channel", "fact_sales.order_status"]


def _lits(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def attribute_values(star: Star) -> DataFrame:
    """(attribute, value) for every distinct value of every known attribute, as text.

    Each table is unpivoted once into (attribute, value) rows and deduplicated
    by one aggregate, so the fact is read once for its two attributes.
    """
    by_table: dict[str, list[str]] = {}
    for attr in KNOWN_ATTRIBUTES:
        table, col = attr.split(".")
        by_table.setdefault(table, []).append(col)
    out = None
    for table, cols in by_table.items():
        df = getattr(star, table).select(F.explode(F.array(*[
            F.struct(F.lit(f"{table}.{c}").alias("attribute"), F.col(c).cast("string").alias("value")) for c in cols
        ])).alias("_a")).select("_a.attribute", "_a.value").distinct()
        out = df if out is None else out.unionByName(df)
    return out


def validate_slice_requests(requests: DataFrame, star: Star) -> DataFrame:
    """(request_id, problem, detail) for unknown names, bad grains, absent values and repeats."""
    known_m, known_a = _lits(KNOWN_MEASURES), _lits(KNOWN_ATTRIBUTES)
    unknown_m = requests.select("request_id", F.lit("unknown_measure").alias("problem"),
                                F.explode(F.filter("measures", lambda m: ~F.array_contains(known_m, m))).alias("detail"))
    used = F.concat(F.col("group_by"), F.transform("filters", lambda f: f["attribute"]))
    unknown_a = requests.select("request_id", F.lit("unknown_attribute").alias("problem"),
                                F.explode(F.filter(used, lambda a: ~F.array_contains(known_a, a))).alias("detail"))
    bad_grain = requests.where(F.col("period_grain").isNotNull() & ~F.col("period_grain").isin(GRAINS)).select(
        "request_id", F.lit("bad_grain").alias("problem"), F.col("period_grain").alias("detail"))
    filters = requests.select("request_id", F.explode("filters").alias("f")).select(
        "request_id", F.col("f.attribute").alias("attribute"), F.explode("f.values").alias("value"))
    absent = filters.where(F.array_contains(known_a, F.col("attribute"))).join(
        attribute_values(star), ["attribute", "value"], "left_anti").select(
        "request_id", F.lit("absent_value").alias("problem"), F.col("value").alias("detail"))
    signature = F.to_json(F.struct("measures", "group_by", "filters", "period_grain"))
    keyed = requests.select("request_id", "requested_at", signature.alias("_sig"))
    first = keyed.groupBy("_sig").agg(F.min(F.struct("requested_at", "request_id")).alias("_first"))
    repeats = keyed.join(first, "_sig").where(F.col("request_id") != F.col("_first.request_id")).select(
        "request_id", F.lit("repeat").alias("problem"), F.col("_first.request_id").cast("string").alias("detail"))
    out = unknown_m.unionByName(unknown_a).unionByName(bad_grain).unionByName(absent).unionByName(repeats)
    return out.distinct()


def wide_star(star: Star) -> DataFrame:
    """The fact with every known attribute as text in one map column, plus period keys.

    ``row_id`` is the sale id, unique in the fact and stable across recomputation.
    A sale without a row in some dimension has null attributes there.
    """
    fact = star.fact_sales
    for t in DIMENSIONS:
        table = getattr(star, t)
        key = table.columns[0]
        fact = fact.join(table.select(key, *[F.col(c).alias(f"{t}.{c}") for c in table.columns]), key, "left")
    pairs = []
    for attr in KNOWN_ATTRIBUTES:
        col = F.col(f"`{attr}`") if not attr.startswith("fact_sales.") else F.col(attr.split(".")[1])
        pairs += [F.lit(attr), col.cast("string")]
    periods = F.create_map(
        F.lit("day"), F.col("`dim_date.date`").cast("string"),
        F.lit("month"), F.col("`dim_date.year_month`"),
        F.lit("quarter"), F.concat(F.col("`dim_date.year`").cast("string"), F.lit("-"), F.col("`dim_date.quarter`")),
        F.lit("year"), F.col("`dim_date.year`").cast("string"),
    )
    return fact.select(
        F.col("sale_id").alias("row_id"), F.create_map(*pairs).alias("attrs"), periods.alias("periods"),
        (F.col("`dim_date.year`") * 12 + F.col("`dim_date.month_number`") - 1).cast("int").alias("month_unit"),
        F.datediff(F.col("`dim_date.date`"), F.lit("1970-01-01").cast("date")).alias("day_unit"),
        "sale_id", "customer_id", "net_revenue", "gross_revenue", "gross_profit", "total_cost", "net_quantity", "discount_pct",
    )


SUMS = ["net_revenue", "gross_revenue", "gross_profit", "total_cost", "net_quantity"]
#: Parts into which cells are dealt to meet the requests that take all of them.
SLOTS = 64
FILTERS = "array<struct<attribute:string,values:array<string>>>"


def answerable(requests_df: DataFrame) -> DataFrame:
    """(request_id, measures, group_by, filters, period_grain) of requests that name known attributes and grains only."""
    known_a = _lits(KNOWN_ATTRIBUTES)
    named = F.concat(F.col("group_by"), F.transform("filters", lambda f: f["attribute"]))
    valid = requests_df.where(F.forall(named, lambda a: F.array_contains(known_a, a)) & (F.col("period_grain").isNull() | F.col("period_grain").isin(GRAINS)))
    return valid.select("request_id", F.array_distinct("measures").alias("measures"), "group_by", F.col("filters").cast(FILTERS).alias("filters"), "period_grain").dropDuplicates(["request_id"])


def same_question(*parts: str) -> Column:
    """A name for the content of some columns: requests that ask the same are answered once."""
    return F.md5(F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}))


def named_attributes(asks: DataFrame, dated: bool | None = None) -> list[str]:
    """The attributes by which requests group or filter, at most all known ones; those of dates, or those of all else, on demand."""
    found = asks.select(F.explode(F.concat("group_by", F.transform("filters", lambda f: f["attribute"])))).distinct().collect()
    return sorted(r[0] for r in found if dated is None or r[0].startswith(_DATE_PREFIX) == dated)


def meet(cells: DataFrame, asks: DataFrame) -> DataFrame:
    """Every cell, with its attributes in the map ``attrs``, joined to each of the ``asks`` whose ``filters`` it passes.

    Each ask is listed in an index under the values of the one filter that has
    the fewest. A cell looks its own values up there and then checks the other
    filters by itself, so conditions are never counted or turned into rows.
    Asks without filters take every cell and are listed under each of its slots.
    """
    fewest = F.array_min(F.transform("filters", lambda f: F.struct(F.size(f["values"]).alias("n"), f["attribute"].alias("attribute"), F.array_distinct(f["values"]).alias("values"))))
    slots = F.struct(F.lit(0).alias("n"), F.lit("").alias("attribute"), F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: i.cast("string")).alias("values"))
    listed = asks.withColumn("_by", F.coalesce(fewest, slots)).select("*", F.col("_by.attribute").alias("_attribute"), F.explode("_by.values").alias("_value")).drop("_by")
    used = [r[0] for r in listed.select("_attribute").distinct().collect()]  # at most all known attributes
    slot = F.struct(F.lit("").alias("key"), F.pmod(F.xxhash64(*[c for c in cells.columns if c not in ("attrs", "periods")]), F.lit(SLOTS)).cast("string").alias("value"))
    own = F.filter(F.array_append(F.map_entries("attrs"), slot), lambda e: e["key"].isin(used))
    found = cells.select("*", F.inline(own).alias("_attribute", "_value")).join(listed, ["_attribute", "_value"])
    return found.where(F.forall("filters", lambda f: F.array_contains(f["values"], F.col("attrs")[f["attribute"]]))).drop("_attribute", "_value")


def as_map(names: list[str], prefix: str) -> Column:
    """A map from names to the columns numbered in their order."""
    pairs = [x for i, n in enumerate(names) for x in (F.lit(n), F.col(f"{prefix}{i}"))]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")


def request_cells(wide: DataFrame, valid: DataFrame) -> DataFrame:
    """The wide star summed up to what the requests can tell apart: named attributes, customer and periods."""
    used, grains = named_attributes(valid), [r[0] for r in valid.where("period_grain is not null").select("period_grain").distinct().collect()]
    keys = {f"_a{i}": F.col("attrs")[a] for i, a in enumerate(used)} | {f"_p{i}": F.col("periods")[g] for i, g in enumerate(grains)}
    cells = wide.groupBy("customer_id", *[v.alias(k) for k, v in keys.items()]).agg(
        *[F.sum(c).alias(c) for c in SUMS], F.count("sale_id").alias("sales"), F.sum("discount_pct").alias("discount_sum"), F.count("discount_pct").alias("discounts"))
    return cells.withColumns({"attrs": as_map(used, "_a"), "periods": as_map(grains, "_p")}).drop(*keys)


def _measure_aggs() -> list[Column]:
    return [
        F.sum("net_revenue").alias("revenue"),
        F.sum("gross_revenue").alias("gross_revenue_total"),
        F.sum("gross_profit").alias("gross_profit_total"),
        F.sum("total_cost").alias("cost_total"),
        F.sum("net_quantity").alias("units_sold"),
        F.sum("sales").alias("transactions"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.try_divide(F.sum("discount_sum").cast("double"), F.sum("discounts").cast("double")).alias("avg_discount"),
    ]


def _measure_values(df: DataFrame) -> DataFrame:
    """Long (measure, value) rows of the requested base measures of aggregated cells."""
    values = {
        "revenue": F.col("revenue"), "gross_revenue_total": F.col("gross_revenue_total"),
        "gross_profit_total": F.col("gross_profit_total"), "cost_total": F.col("cost_total"),
        "units_sold": F.col("units_sold"), "transactions": F.col("transactions"),
        "active_customers": F.col("active_customers"),
        "avg_ticket": safe_ratio("revenue", "transactions"), "margin": safe_ratio("gross_profit_total", "revenue"),
        "avg_discount": F.col("avg_discount"), "revenue_per_customer": safe_ratio("revenue", "active_customers"),
    }
    entries = F.map_from_arrays(_lits(list(values)), F.array(*[v.cast("double") for v in values.values()]))
    return df.select("request_id", "group", "period", F.explode("measures").alias("measure"), entries.alias("_v")).select(
        "request_id", "group", "period", "measure", F.col("_v")[F.col("measure")].alias("value"))


def _group_key(group_by: Column) -> Column:
    return F.transform(group_by, lambda a: F.concat(a, F.lit("="), F.coalesce(F.col("attrs")[a], F.lit(""))))


def _period(grain: Column) -> Column:
    return F.when(grain.isNotNull(), F.col("periods")[grain])


def slice_measures(requests_df: DataFrame, star: Star) -> DataFrame:
    """Every known measure of every request, per group and period, in long form.

    Columns: request_id, group (``attribute=value`` texts in the request's
    group-by order), period (null without a grain), measure, value (double).
    Requests naming unknown attributes or grains are skipped, and unknown
    measure names are ignored. Time measures are those of ``slice_measures_time``.
    """
    valid = answerable(requests_df).withColumn("ask", same_question("filters", "group_by", "period_grain")).checkpoint()
    based = valid.withColumn("measures", F.array_intersect("measures", _lits(BASE_MEASURES))).where(F.size("measures") > 0)
    asks = based.select("ask", "filters", "group_by", "period_grain").dropDuplicates(["ask"])
    cells = request_cells(wide_star(star), asks).checkpoint()
    rows = meet(cells, asks).withColumns({"group": _group_key(F.col("group_by")), "period": _period(F.col("period_grain"))})
    totals = rows.groupBy("ask", "group", "period").agg(*_measure_aggs())
    base = _measure_values(totals.join(based.select("request_id", "ask", "measures"), "ask"))
    return base.unionByName(slice_measures_time(requests_df, star).drop("label"))


# ---- time measures per request ---------------------------------------------------------

_DATE_PREFIX = "dim_date."
#: Month spans of a cell: how many months back, by the prefix of the sums over them.
SHIFTS = {"now": 0, "year": 12, "month": 1}


def calendar_days(star: Star) -> DataFrame:
    """The calendar's days with their attributes as text in the map ``attrs``, period keys, month number and the days of that month in the calendar."""
    d = star.dim_date
    pairs = [x for c in d.columns for x in (F.lit(f"{_DATE_PREFIX}{c}"), F.col(c).cast("string"))]
    month = (F.col("year") * 12 + F.col("month_number") - 1).cast("int")
    days = d.select("date", F.create_map(*pairs).alias("attrs"), month.alias("month"), F.create_map(
        F.lit("day"), F.col("date").cast("string"), F.lit("month"), F.col("year_month"),
        F.lit("quarter"), F.concat(F.col("year").cast("string"), F.lit("-"), F.col("quarter")), F.lit("year"), F.col("year").cast("string")).alias("periods"))
    return days.join(days.groupBy("month").agg(F.count(F.lit(1)).alias("month_days"), F.max("date").alias("month_end")), "month")


def spans(star: Star, dates: DataFrame) -> DataFrame:
    """(dates, gd, period, span, month, date): the days over which each cell of the calendar is summed, as whole months or single days.

    ``dates`` has the distinct date questions: filters, group_by and
    period_grain. A cell is a period with a set of date members. The span "now"
    is its own days; "year" and "month" are these moved back twelve months and
    one; "ytd" runs from 1 January to the cell's last day. A month that lies in
    the cell with all its days moves whole, other days and all at day grain move
    singly, to the end of shorter months, and count once. ``date`` is null for whole months.
    """
    members = F.transform("group_by", lambda a: F.coalesce(F.col("attrs")[a], F.lit("")))
    found = meet(calendar_days(star), dates).select("dates", members.alias("gd"), _period(F.col("period_grain")).alias("period"), "period_grain", "month", "date", "month_days", "month_end")
    cell = ["dates", "gd", "period"]
    months = found.groupBy(*cell, "period_grain", "month", "month_days", "month_end").agg(F.collect_list("date").alias("days"), F.max("date").alias("last"))
    whole = (F.size("days") == F.col("month_days")) & ~F.col("period_grain").eqNullSafe(F.lit("day"))
    moved = [F.struct(F.lit(name).alias("span"), (F.col("month") - back).alias("month"), F.when(whole, F.array(F.lit(None).cast("date"))).otherwise(
        F.transform("days", lambda d: F.add_months(d, F.lit(-back)))).alias("days")) for name, back in SHIFTS.items()]
    shifted = months.select(*cell, F.inline(F.array(*moved))).select(*cell, "span", "month", F.explode("days").alias("date")).distinct()

    last = months.groupBy(*cell).agg(F.max(F.struct("last", "month", "month_end")).alias("end")).select(*cell, "end.*")
    before = F.filter(F.sequence(F.col("month") - F.col("month") % 12, F.col("month")), lambda m: (m < F.col("month")) | (F.col("last") == F.col("month_end")))
    full = last.select(*cell, F.lit("ytd").alias("span"), F.explode(before).alias("month"), F.lit(None).cast("date").alias("date"))
    part = last.where("last < month_end").select(*cell, F.lit("ytd").alias("span"), "month", F.explode(F.sequence(F.trunc("last", "month"), "last")).alias("date"))
    return shifted.unionByName(full).unionByName(part)


def member_sums(star: Star, others: DataFrame) -> DataFrame:
    """(others, go, month, date, revenue, profit, transactions) per set of members that are no dates, for each month (date null) and each day.

    ``others`` has the distinct questions about all but dates: filters and group_by. Undated sales are left out.
    """
    used = named_attributes(others)
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.col("day_unit"))
    cells = wide_star(star).where("day_unit is not null").groupBy(F.col("month_unit").alias("month"), date.alias("date"), *[F.col("attrs")[a].alias(f"_a{i}") for i, a in enumerate(used)]).agg(
        F.sum("net_revenue").alias("revenue"), F.sum("gross_profit").alias("profit"), F.count("sale_id").alias("transactions"))
    cells = cells.withColumn("attrs", as_map(used, "_a")).drop(*[f"_a{i}" for i in range(len(used))])
    rows = meet(cells, others).withColumn("go", F.transform("group_by", lambda a: F.coalesce(F.col("attrs")[a], F.lit(""))))
    sums = [F.sum(c).alias(c) for c in ("revenue", "profit", "transactions")]
    daily = rows.groupBy("others", "go", "month", "date").agg(*sums).checkpoint()
    return daily.unionByName(daily.groupBy("others", "go", "month").agg(*sums).withColumn("date", F.lit(None).cast("date")))


def slice_measures_time(requests_df: DataFrame, star: Star) -> DataFrame:
    """The time measures of every request, with card labels: (request_id, group, period, measure, value, label).

    A cell joins a period and date members, found on calendar days that pass the
    date filters, with other members, found among sales that pass the other
    filters. Prior values and the year to date look at other days than the
    cell's own, so date filters and date members don't hold there; see
    ``spans``. Only values that are not null have a row; year-over-year changes have a label.
    """
    dated = answerable(requests_df).withColumn("measures", F.array_intersect("measures", _lits(TIME_MEASURES))).where(F.size("measures") > 0)
    is_date = lambda a: a.startswith(_DATE_PREFIX)
    split = dated.select("request_id", "measures", "group_by", "period_grain",
                         F.filter("filters", lambda f: is_date(f["attribute"])).alias("date_filters"), F.filter("filters", lambda f: ~is_date(f["attribute"])).alias("other_filters"),
                         F.filter("group_by", is_date).alias("date_by"), F.filter("group_by", lambda a: ~is_date(a)).alias("other_by"))
    asked = split.withColumns({"dates": same_question("date_filters", "date_by", "period_grain"), "others": same_question("other_filters", "other_by")}).checkpoint()
    dates = asked.select("dates", F.col("date_filters").alias("filters"), F.col("date_by").alias("group_by"), "period_grain").dropDuplicates(["dates"])
    others = asked.select("others", F.col("other_filters").alias("filters"), F.col("other_by").alias("group_by")).dropDuplicates(["others"])

    both = asked.select("dates", "others").distinct().join(spans(star, dates), "dates").withColumn("date", F.coalesce("date", F.lit("0001-01-01").cast("date")))
    sums = member_sums(star, others).withColumn("date", F.coalesce("date", F.lit("0001-01-01").cast("date")))
    named = {f"{span}_{c}": F.sum(F.when(F.col("span") == span, F.col(c))) for span in (*SHIFTS, "ytd") for c in ("revenue", "profit", "transactions")}
    cells = both.join(sums, ["others", "month", "date"]).groupBy("dates", "others", "gd", "go", "period").agg(*[v.alias(k) for k, v in named.items()])

    values = {
        "revenue_ytd": F.col("ytd_revenue"),
        "revenue_prior_year": F.col("year_revenue"), "revenue_yoy": relative_change("now_revenue", "year_revenue"),
        "revenue_prior_month": F.col("month_revenue"), "revenue_mom": relative_change("now_revenue", "month_revenue"),
        "profit_prior_year": F.col("year_profit"), "profit_yoy": relative_change("now_profit", "year_profit"),
        "margin_prior_year": safe_ratio("year_profit", "year_revenue"),
        "margin_yoy": blank_aware_difference(safe_ratio("now_profit", "now_revenue"), safe_ratio("year_profit", "year_revenue")),
        "transactions_prior_year": F.col("year_transactions"), "transactions_yoy": relative_change("now_transactions", "year_transactions"),
    }
    told = cells.select("dates", "others", "gd", "go", "period", F.map_from_arrays(_lits(list(values)), F.array(*[v.cast("double") for v in values.values()])).alias("values"))
    group = F.transform("group_by", lambda a: F.concat(a, F.lit("="), F.when(is_date(a), F.get("gd", F.array_position("date_by", a).cast("int") - 1))
                                                       .otherwise(F.get("go", F.array_position("other_by", a).cast("int") - 1))))
    rows = told.join(asked, ["dates", "others"]).select("request_id", group.alias("group"), "period", F.explode("measures").alias("measure"), "values")
    rows = rows.select("request_id", "group", "period", "measure", F.col("values")[F.col("measure")].alias("value")).where("value is not null")
    label = F.when(F.col("measure").isin("revenue_yoy", "profit_yoy", "transactions_yoy"), percent_label("value")).when(F.col("measure") == "margin_yoy", points_label("value"))
    return rows.withColumn("label", label)


REQUEST_DDL = ("request_id bigint, requested_at timestamp_ntz, measures array<string>, group_by array<string>, "
               "filters array<struct<attribute:string, values:array<string>>>, period_grain string")


def slice_star(star: Star, measures: list[str], group_by: list[str] | None = None,
               filters: dict[str, list[str]] | None = None, period_grain: str | None = None) -> DataFrame:
    """Evaluate measures by attributes under filters for one ad-hoc question.

    ``group_by`` and filter keys are ``table.column`` names of the star, for
    example ``slice_star(star, ["revenue", "revenue_yoy"], ["dim_region.region"],
    {"dim_date.year": ["2024"]}, "month")``. Returns (group, period, measure, value).
    """
    import datetime as dt

    spark = star.fact_sales.sparkSession
    filter_rows = [{"attribute": a, "values": list(v)} for a, v in (filters or {}).items()]
    request = spark.createDataFrame(
        [(0, dt.datetime(1970, 1, 1), list(measures), list(group_by or []), filter_rows, period_grain)], REQUEST_DDL)
    return slice_measures(request, star).drop("request_id")
