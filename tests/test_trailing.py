"""Trailing years, months as known, and changes by delivery."""

from __future__ import annotations

import os
import uuid

import datetime as dt

import pytest

from tallystar import jobs
from tallystar.plans import duckdb_sql, trailing
from tallystar.plans.star import star_from_extract

from conftest import duck_rows, rows_of
from handmade import extract


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["trailing_year_kpis", "revenue_as_known"])
def test_matches_duckdb(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    got = rows_of(getattr(jobs, name)(spark, source))
    assert got and got == duck_rows(source, getattr(duckdb_sql, name.upper() + "_SQL"))


def test_a_year_ends_on_its_own_figures(spark, sf001):
    by_day = {r.date: r for r in jobs.trailing_year_kpis(spark, sf001).collect()}
    for year in jobs.yearly_growth(spark, sf001).collect():
        if (last := dt.date(year.year, 12, 31)) in by_day:
            assert by_day[last].revenue == year.revenue


def test_no_sales_give_no_rows(spark):
    none = extract(spark, [])
    assert trailing.trailing_year_kpis(star_from_extract(none).fact_sales).count() == 0
    assert trailing.revenue_as_known(none).count() == 0
