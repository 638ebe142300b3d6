"""Core star tables, views and headline queries against DuckDB restatements."""

from __future__ import annotations

import pytest

from tallystar import jobs
from tallystar.plans import duckdb_sql

from conftest import duck_rows, rows_of

CORE = [
    "clean_sales", "fact_sales", "dim_customer", "dim_product", "dim_seller", "dim_region", "dim_date",
    "executive_kpis", "vw_sales_monthly", "vw_sales_by_region", "vw_sales_by_category",
    "vw_customer_metrics", "top_products", "seller_ranking", "yearly_growth", "channel_performance",
    "dedup_keep_first", "check_null_keys", "status_vocabulary", "cancellation_rate_by_channel",
    "late_arrivals_report", "discount_vs_revenue", "price_vs_profit", "return_rate_by_product",
    "top_products_per_category", "weekday_sales_profile", "core_measures_monthly", "profit_margin_yoy_monthly",
    "transactions_yoy_monthly", "yoy_by_region_quarter", "yoy_kpi_labels", "overview_kpi_cards", "overview_breakdowns",
    "sales_breakdowns", "customer_product_performance", "sales_cube_rollup", "seller_rank_within_team",
    "customer_cohort_revenue", "new_vs_returning_monthly", "product_revenue_pareto", "duplicate_conflicts", "extract_profile",
    "extract_reconciliation", "dimension_vote_conflicts", "quarantine_invalid_rows", "check_table_contract",
    "parse_sale_date", "normalize_region",
]


@pytest.mark.parametrize("name", CORE)
def test_matches_duckdb(spark, sf001, name):
    got = rows_of(getattr(jobs, name)(spark, sf001))
    want = duck_rows(sf001, getattr(duckdb_sql, name.upper() + "_SQL"))
    assert got == want


@pytest.mark.parametrize("name", ["fact_sales", "dim_customer", "executive_kpis", "vw_sales_monthly", "customer_cohort_revenue", "quarantine_invalid_rows", "vw_customer_metrics"])
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    got = rows_of(getattr(jobs, name)(spark, odd))
    want = duck_rows(odd, getattr(duckdb_sql, name.upper() + "_SQL"))
    assert got == want


def test_sorted_outputs(spark, sf001):
    trend = [(r.year, r.month_number) for r in jobs.monthly_trend(spark, sf001).collect()]
    assert trend == sorted(trend)
    sellers = [(-r.revenue, r.seller_name, r.seller_team) for r in jobs.seller_ranking(spark, sf001).collect()]
    assert sellers == sorted(sellers)
    channels = [(-r.revenue, r.channel) for r in jobs.channel_performance(spark, sf001).collect()]
    assert channels == sorted(channels)
    top = [(-r.revenue, r.product_name, r.category) for r in jobs.top_products(spark, sf001).collect()]
    assert top == sorted(top) and len(top) <= 10
    years = [r.year for r in jobs.yearly_growth(spark, sf001).collect()]
    assert years == sorted(years)


def test_view_revenue_adds_up_to_total(spark, sf001):
    total = jobs.executive_kpis(spark, sf001).first().revenue
    for view in ["vw_sales_monthly", "vw_sales_by_region", "vw_sales_by_category", "vw_customer_metrics"]:
        col = "lifetime_revenue" if view == "vw_customer_metrics" else "revenue"
        assert sum(r[col] for r in getattr(jobs, view)(spark, sf001).collect()) == total


def test_result_survives_repartitioning(spark, sf001):
    from tallystar.plans import star as star_plan
    from tallystar.sources.extract import read_extract
    raw = read_extract(spark, sf001)
    a = rows_of(star_plan.star_from_extract(raw).tables()["fact_sales"])
    b = rows_of(star_plan.star_from_extract(raw.repartition(13)).tables()["fact_sales"])
    assert a == b
