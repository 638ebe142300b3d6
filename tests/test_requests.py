"""Report request slicing against a direct pandas evaluation of each request."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallystar.plans import requests
from tallystar.plans.star import star_from_extract
from tallystar.sources.extract import read_extract, read_table


@pytest.fixture(scope="module")
def setup(spark, sf001):
    star = star_from_extract(read_extract(spark, sf001))
    reqs = read_table(spark, sf001, "slice_requests")
    return star, reqs


def test_slice_measures_match_direct_evaluation(setup):
    star, reqs = setup
    got = requests.slice_measures(reqs, star).toPandas()
    wide = requests.wide_star(star).toPandas()
    attrs = pd.DataFrame(list(wide["attrs"].map(dict)))
    periods = pd.DataFrame(list(wide["periods"].map(dict)))
    known = set(requests.KNOWN_ATTRIBUTES)
    checked = 0
    for req in reqs.collect():
        names = list(req.group_by) + [f.attribute for f in req.filters]
        if any(n not in known for n in names) or (req.period_grain and req.period_grain not in requests.GRAINS):
            assert (got["request_id"] == req.request_id).sum() == 0
            continue
        mask = pd.Series(True, index=wide.index)
        for f in req.filters:
            mask &= attrs[f.attribute].isin(list(f.values))
        rows = wide[mask].copy()
        keys = [attrs.loc[rows.index, a].fillna("").map(lambda v, a=a: f"{a}={v}") for a in req.group_by]
        rows["_g"] = list(zip(*keys)) if keys else [()] * len(rows)
        rows["_p"] = periods.loc[rows.index, req.period_grain] if req.period_grain else None
        mine = got[got["request_id"] == req.request_id]
        if "revenue" in req.measures:
            want = rows.groupby(["_g", "_p"], dropna=False)["net_revenue"].apply(lambda s: float(s.sum()))
            have = {(tuple(g), p): v for g, p, m, v in zip(mine["group"], mine["period"], mine["measure"], mine["value"]) if m == "revenue"}
            assert len(have) == len(want)
            for (g, p), v in want.items():
                key = (g, None if (p is None or p != p) else p)
                assert have[key] == pytest.approx(v)
            checked += 1
        if "transactions" in req.measures:
            counts = rows.groupby(["_g", "_p"], dropna=False).size()
            assert (mine["measure"] == "transactions").sum() == len(counts)
    assert checked > 0


def test_validation_flags_unknown_names_and_repeats(setup):
    star, reqs = setup
    found = requests.validate_slice_requests(reqs, star)
    problems = {r.problem for r in found.collect()}
    assert problems <= {"unknown_measure", "unknown_attribute", "bad_grain", "absent_value", "repeat"}
    repeats = found.where(F.col("problem") == "repeat").collect()
    ids = {r.request_id: r for r in reqs.collect()}
    for r in repeats:
        a, b = ids[r.request_id], ids[int(r.detail)]
        assert (list(a.measures), list(a.group_by), a.period_grain) == (list(b.measures), list(b.group_by), b.period_grain)
        assert (b.requested_at, b.request_id) < (a.requested_at, a.request_id)


def moved_back(days: set[dt.date], months: int, calendar: set[dt.date], single: bool) -> set[dt.date]:
    """The days some months earlier: whole months as a whole, other days one by one, clamped to the month's end."""
    found = set()
    for d in days:
        first = (pd.Timestamp(d) - pd.DateOffset(months=months)).date()
        whole = {c for c in calendar if (c.year, c.month) == (d.year, d.month)} <= days and not single
        found |= set(pd.date_range(first.replace(day=1), periods=pd.Timestamp(first).days_in_month).date) if whole else {first}
    return found


def change(now: float | None, before: float | None) -> float | None:
    return ((now or 0) - before) / before if before else None


def check_time_measures(star, reqs) -> int:
    """Compare each request's time measures with sums over explicit sets of days; the number of values compared."""
    got = {(r.request_id, tuple(r.group), r.period, r.measure): r for r in requests.slice_measures_time(reqs, star).collect()}
    calendar = {r.date: (r.attrs, r.periods) for r in requests.calendar_days(star).collect()}
    sales = requests.wide_star(star).where("day_unit is not null").collect()
    days_of = [dt.date(1970, 1, 1) + dt.timedelta(days=r.day_unit) for r in sales]
    known, want = set(requests.KNOWN_ATTRIBUTES), {}
    for req in reqs.collect():
        names = [*req.group_by, *(f.attribute for f in req.filters)]
        asked = set(req.measures) & set(requests.TIME_MEASURES)
        if not asked or any(n not in known for n in names) or (req.period_grain and req.period_grain not in requests.GRAINS):
            continue
        date = lambda a: a.startswith("dim_date.")
        passes = lambda attrs, dated: all(attrs.get(f.attribute) in f.values for f in req.filters if date(f.attribute) == dated)
        cells, groups = {}, {}
        for day, (attrs, periods) in calendar.items():
            if passes(attrs, True):
                cells.setdefault((tuple(attrs[a] for a in req.group_by if date(a)), periods[req.period_grain] if req.period_grain else None), set()).add(day)
        for day, r in zip(days_of, sales):
            if passes(r.attrs, False):
                by_day = groups.setdefault(tuple(r.attrs[a] or "" for a in req.group_by if not date(a)), {})
                old = by_day.get(day, (0, 0, 0))
                by_day[day] = (old[0] + r.net_revenue, old[1] + r.gross_profit, old[2] + 1)
        for (members, period), days in cells.items():
            single, last = req.period_grain == "day", max(days)
            year, month = moved_back(days, 12, set(calendar), single), moved_back(days, 1, set(calendar), single)
            for others, by_day in groups.items():
                def total(chosen, part):
                    found = [by_day[d][part] for d in by_day if chosen(d)]
                    return float(sum(found)) if found else None
                now, was, then = ([total(c.__contains__, i) for i in range(3)] for c in (days, year, month))
                margin, old_margin = (p / r if r and p is not None else None for r, p, _ in (now, was))
                values = {
                    "revenue_ytd": total(lambda d: dt.date(last.year, 1, 1) <= d <= last, 0), "revenue_prior_year": was[0], "revenue_yoy": change(now[0], was[0]),
                    "revenue_prior_month": then[0], "revenue_mom": change(now[0], then[0]), "profit_prior_year": was[1], "profit_yoy": change(now[1], was[1]),
                    "margin_prior_year": old_margin, "margin_yoy": None if margin is None and old_margin is None else (margin or 0) - (old_margin or 0),
                    "transactions_prior_year": was[2], "transactions_yoy": change(now[2], was[2]),
                }
                parts = iter(members), iter(others)
                group = tuple(f"{a}={next(parts[not date(a)])}" for a in req.group_by)
                want |= {(req.request_id, group, period, m): values[m] for m in asked if values[m] is not None}
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key].value == pytest.approx(value, rel=1e-6, abs=1e-9), key
        assert (got[key].label is None) == (key[3] not in ("revenue_yoy", "profit_yoy", "margin_yoy", "transactions_yoy"))
    return len(want)


def test_time_measures_match_direct_evaluation(setup):
    star, reqs = setup
    assert check_time_measures(star, reqs) > 100


def test_time_measures_over_parts_of_months(spark, setup):
    star, _ = setup
    every = requests.TIME_MEASURES
    asks = [([], [("dim_date.weekday_number", ["1", "2"])], "month"), (["dim_region.region"], [("dim_date.day", [str(d) for d in range(5, 32)])], "quarter"),
            (["dim_date.is_weekend", "fact_sales.channel"], [], None), ([], [("dim_date.year_month", ["2024-02", "2024-03"]), ("dim_region.region", ["Sul", "Nordeste"])], "day"),
            (["dim_date.quarter"], [("dim_date.year", ["2023", "2024"])], "year"), ([], [("dim_region.region", ["no such region"])], "month")]
    rows = [(i, dt.datetime(2024, 1, 1), every, by, filters, grain) for i, (by, filters, grain) in enumerate(asks)]
    assert check_time_measures(star, spark.createDataFrame([*rows, (9, *rows[0][1:])], requests.REQUEST_DDL)) > 500


def test_slice_star_answers_one_question(setup):
    star, _ = setup
    got = {(tuple(r.group), r.period, r.measure): r.value for r in requests.slice_star(
        star, ["revenue", "transactions"], ["dim_region.region"], {"dim_date.year": ["2024"]}, "year").collect()}
    rows = star.fact_sales.join(star.dim_region, "region_id").join(star.dim_date, "date_id").where("year = 2024")
    want = {r.region: (float(r.rev), r.n) for r in rows.groupBy("region").agg(F.sum("net_revenue").alias("rev"),
                                                                            F.count("sale_id").alias("n")).collect()}
    assert {g[0].split("=", 1)[1] for g, _, _ in got} == set(want)
    for region, (rev, n) in want.items():
        key = (f"dim_region.region={region}",)
        assert got[(key, "2024", "revenue")] == pytest.approx(rev) and got[(key, "2024", "transactions")] == n


def test_totals_count_every_sale(spark, odd):
    """Some sales of this table have no customer, product or region."""
    star = star_from_extract(read_extract(spark, odd))
    got = {r.measure: r.value for r in requests.slice_star(star, ["revenue", "transactions", "active_customers", "avg_discount"]).collect()}
    want = star.fact_sales.agg(F.sum("net_revenue").alias("revenue"), F.count("sale_id").alias("transactions"),
                               F.count_distinct("customer_id").alias("active_customers"), F.avg("discount_pct").alias("avg_discount")).first()
    assert {k: pytest.approx(float(v), rel=1e-6) for k, v in want.asDict().items()} == got
