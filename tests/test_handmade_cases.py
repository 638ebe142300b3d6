"""Semantics on hand-made rows: keep-first, cancel filter, exact money, votes and periods."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from tallystar.plans import periods, queries, reports
from tallystar.plans.star import star_from_extract

from handmade import ROWS, extract


@pytest.fixture(scope="module")
def star(spark):
    return star_from_extract(extract(spark))


def test_fact_rows(star):
    got = {r.sale_id: (r.net_quantity, r.gross_revenue, r.discount_amount, r.net_revenue, r.total_cost, r.gross_profit, r.margin_pct)
           for r in star.tables()["fact_sales"].collect()}
    assert got == {
        "X1": (2, D("200.00"), D("20.00"), D("180.00"), D("120.00"), D("60.00"), D("0.33")),
        "X3": (3, D("300.00"), D("0.00"), D("300.00"), D("180.00"), D("120.00"), D("0.40")),
        "X4": (-1, D("-100.00"), D("-10.00"), D("-90.00"), D("-60.00"), D("-30.00"), D("0.33")),
        "X5": (1, D("10.00"), D("10.00"), D("0.00"), D("4.00"), D("-4.00"), D("0.00")),
        "X6": (1, D("10.05"), D("1.01"), D("9.05"), D("4.00"), D("5.05"), D("0.56")),
    }


def test_dimensions(star):
    customers = {r.customer_id: tuple(r)[1:] for r in star.dim_customer.collect()}
    assert customers == {1: ("Ana", "Unknown", "Anápolis", "GO"), 2: ('Lima, "Bia"', "Corporate", "Unknown", "SP")}
    regions = {r.region_id: r.region for r in star.dim_region.collect()}
    assert regions[1] == "Centro-Oeste" and 3 not in regions
    dates = [r.date for r in star.dim_date.orderBy("date").collect()]
    assert len(dates) == 370 and all((b - a).days == 1 for a, b in zip(dates, dates[1:]))
    row = star.dim_date.where("date_id = 20240229").first()
    assert (row.month_name, row.weekday_name, row.weekday_number, row.is_weekend, row.quarter) == ("February", "Thursday", 4, False, "Q1")


def test_headline_queries(star):
    k = queries.executive_kpis(star).first()
    assert (k.revenue, k.gross_profit, k.margin_pct, k.transactions, k.avg_ticket) == (
        D("399.05"), D("151.05"), D("37.85"), 5, D("79.81"))
    growth = {r.year: r.yoy_growth_pct for r in queries.yearly_growth(star).collect()}
    assert growth == {2023: None, 2024: D("21.69")}
    channels = {r.channel: r.margin_pct for r in queries.channel_performance(star).collect()}
    assert channels["Phone"] is None


def test_period_comparisons(star):
    yoy = {r.year_month: r for r in periods.revenue_yoy_monthly(star).collect()}
    assert yoy["2024-02"].revenue_prior_year == D("180.00")
    mom = {r.year_month: r for r in periods.revenue_mom_monthly(star).collect()}
    assert mom["2024-02"].revenue_prior_month is None
    assert mom["2024-03"].revenue == D("-80.95") and mom["2024-03"].revenue_prior_month == D("300.00")
    assert mom["2023-03"].revenue_mom == -1.0
    ytd = {r.year_month: r.revenue_ytd for r in periods.revenue_ytd_monthly(star).collect()}
    assert ytd["2024-03"] == D("219.05") and ytd["2023-03"] == D("180.00")
    assert yoy["2024-03"].revenue_prior_year is None
    labels = {r.year_month: r for r in periods.yoy_kpi_labels(star).collect()}
    assert labels["2024-02"].revenue_yoy_label == "▲ 66,67% vs. ano anterior"
    daily = {r.date.isoformat(): r for r in periods.revenue_yoy_daily(star).collect()}
    assert daily["2024-02-28"].revenue_prior_year == D("180.00") and daily["2024-02-29"].revenue_prior_year == D("180.00")


def _changed(row_no, column, value):
    from tallystar.schema import REQUIRED_COLUMNS
    rows = [list(r) for r in ROWS]
    rows[row_no][REQUIRED_COLUMNS.index(column)] = value
    return rows


def test_returns_match_the_latest_earlier_sale(spark):
    def sale(sale_id, day, status, customer="1"):
        row = list(ROWS[4])
        row[0], row[1], row[2], row[-1] = sale_id, day, customer, status
        return row
    # Made-up sales: two on one day, one after the return, and a return without a sale.
    rows = [sale("A", "2024-01-01", "Concluído"), sale("B", "2024-01-05", "Concluído"), sale("C", "2024-01-05", "Pendente"),
            sale("D", "2024-01-09", "Devolvido"), sale("E", "2024-01-10", "Concluído"), sale("F", "2024-01-09", "devolvido ", "2"),
            sale("G", "2024-01-10", "Devolvido")]
    got = {r.sale_id: tuple(r)[1:] for r in reports.match_returns_to_sales(star_from_extract(extract(spark, rows)).fact_sales).collect()}
    assert got == {"D": (3, "C", 3, 4), "F": (3, None, None, None), "G": (3, "E", 3, 0)}
