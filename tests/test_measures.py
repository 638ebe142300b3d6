"""The eleven measures on made-up sales, and the keyed state that marks first copies."""

from __future__ import annotations

from decimal import Decimal as D

import pandas as pd
import pytest

from tallystar.operators.calendar import with_calendar
from tallystar.plans import measures
from tallystar.plans.star import star_from_extract

from handmade import extract

MARCH = {  # a return of 90.00, a sale given away and one of 9.05
    "revenue": D("-80.95"), "gross_revenue_total": D("-79.95"), "gross_profit_total": D("-28.95"), "cost_total": D("-52.00"), "units_sold": 1,
    "transactions": 3, "active_customers": 2, "avg_ticket": -80.95 / 3, "margin": 28.95 / 80.95, "avg_discount": 0.4, "revenue_per_customer": -80.95 / 2,
}


def test_measures_by_month_and_channel(spark):
    star = star_from_extract(extract(spark))
    assert set(MARCH) == set(measures.MEASURES)
    for name, value in MARCH.items():
        got = {r.year_month: r[name] for r in measures.measure_by_month(star, name).collect()}
        assert set(got) == {"2023-02", "2024-02", "2024-03"}
        assert float(got["2024-03"]) == pytest.approx(float(value)), name
    by_channel = {r.channel: r for r in measures.evaluate(with_calendar(star.fact_sales), ["channel"], list(MARCH)).collect()}
    assert by_channel["Phone"].revenue == 0 and by_channel["Phone"].margin is None and by_channel["Phone"].avg_ticket == 0
    assert by_channel["Online"].active_customers == 2 and by_channel["Online"].transactions == 3
    with pytest.raises(ValueError):
        measures.evaluate(star.fact_sales, [], ["no such measure"])


class Seen:
    """A key's state as the stream keeps it."""

    def __init__(self):
        self.exists = False

    def update(self, value: tuple) -> None:
        self.exists = True
