"""Approximate and fitted results against brute-force computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystar.plans import reports
from tallystar.plans.star import star_from_extract
from tallystar.sources.extract import read_extract


@pytest.fixture(scope="module")
def star(spark, sf01):
    return star_from_extract(read_extract(spark, sf01))


def test_customer_sketches_within_two_percent(star):
    est = {r.year_month: r.active_customers_est for r in reports.approx_active_customers_monthly(star).collect()}
    rows = star.fact_sales.join(star.dim_date, "date_id")
    exact = {r.year_month: r.n for r in rows.groupBy("year_month").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.02 * exact[m] for m in exact)
    sketches = reports.monthly_customer_sketches(star)
    for span in (["year", "quarter"], ["year"]):
        merged = {tuple(r[:-1]): r[-1] for r in sketches.groupBy(*span).agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("e")).collect()}
        truth = {tuple(r[:-1]): r[-1] for r in rows.groupBy(*span).agg(F.count_distinct("customer_id")).collect()}
        assert all(abs(merged[k] - truth[k]) <= 0.02 * truth[k] for k in truth)


def test_ticket_quantiles_rank_error(star):
    got = {r.category: r for r in reports.approx_ticket_quantiles_by_category(star).collect()}
    values = star.fact_sales.join(star.dim_product, "product_id").select("category", "net_revenue").toPandas()
    for category, group in values.groupby("category"):
        v = sorted(float(x) for x in group["net_revenue"].dropna())
        n = len(v)
        assert got[category].n == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            x = float(getattr(got[category], name))
            lo = sum(1 for y in v if y < x) + 1
            hi = sum(1 for y in v if y <= x)
            assert lo <= hi and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_regression_matches_numpy(star):
    got = {r.subcategory: r for r in reports.discount_units_regression(star).collect()}
    rows = star.fact_sales.join(star.dim_product, "product_id").where(
        F.lower(F.trim("order_status")) != "devolvido").select("subcategory", "quantity", "discount_pct").toPandas()
    for sub, g in rows.groupby("subcategory"):
        x, y = g["discount_pct"].astype(float).to_numpy(), g["quantity"].astype(float).to_numpy()
        r = got[sub]
        assert r.n == len(g)
        if np.all(x == x[0]):
            assert r.slope is None and r.r2 is None and r.intercept == pytest.approx(y.mean())
            continue
        slope, intercept = np.polyfit(x, y, 1)
        resid = y - (intercept + slope * x)
        r2 = 1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert r.slope == pytest.approx(slope, rel=1e-6, abs=1e-9)
        assert r.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-9)
        assert r.r2 == pytest.approx(r2, rel=1e-6, abs=1e-9)
