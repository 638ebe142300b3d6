"""Revenue drivers, team history and restatement against hand-made rows and plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest

from tallystar.plans import cleaning, history
from tallystar.plans.star import star_from_clean
from tallystar.sources.extract import read_extract

from handmade import ROWS, extract


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def clean(request, spark, data_root):
    return cleaning.clean_sales(read_extract(spark, f"{data_root}/{request.param}")).cache()


def test_revenue_change_drivers(clean):
    star = star_from_clean(clean)
    months = {r.date.year * 12 + r.date.month - 1 for r in star.dim_date.collect()}
    category = {r.product_id: r.category for r in star.dim_product.collect()}
    sums = defaultdict(lambda: [[0, D(0), 0], [0, D(0), 0]])
    for r in star.fact_sales.where("date_id is not null and product_id is not null").collect():
        month = r.date_id // 10000 * 12 + r.date_id // 100 % 100 - 1
        for side, at in ((1, month), (0, month + 12)):
            if at in months:
                s = sums[at // 12, r.product_id][side]
                s[0] += r.net_quantity or 0
                s[1] += r.net_revenue or 0
                s[2] += 1
    compared = {year for (year, _), s in sums.items() if s[0][2]}
    expected = defaultdict(lambda: [D(0), D(0), 0.0, 0.0, D(0), D(0), D(0)])
    for (year, product), ((q0, r0, n0), (q1, r1, n1)) in sums.items():
        if year in compared:
            e = expected[year, category[product]]
            e[0] += r1
            e[1] += r0
            if n0 and n1 and q0 > 0 and q1 > 0:
                volume = (q1 - q0) * float(r0) / q0
                e[2] += volume
                e[3] += float(r1 - r0) - volume
            else:
                e[4 if not n0 else 5 if not n1 else 6] += r1 - r0
    got = {(r.year, r.category): list(r)[2:] for r in history.revenue_change_drivers(star).collect()}
    assert got.keys() == expected.keys() and got
    for key, values in got.items():
        assert [float(v) for v in values] == pytest.approx([float(v) for v in expected[key]], abs=1e-4)


def test_seller_team_history(clean):
    teams, sales = defaultdict(Counter), defaultdict(list)
    for r in star_from_clean(clean).fact_sales.join(clean.select("sale_id", "sale_date", "seller_team"), "sale_id").collect():
        if r.seller_id is not None and r.sale_date is not None:
            sales[r.seller_id].append((r.sale_date, r.net_revenue or 0))
            if r.seller_team:
                teams[r.seller_id, r.sale_date][r.seller_team] += 1
    runs = defaultdict(list)
    for (seller, day), votes in sorted(teams.items()):
        team = min(votes, key=lambda t: (-votes[t], t))
        if not runs[seller] or runs[seller][-1][1] != team:
            runs[seller].append((day, team))
    expected = set()
    for seller, periods in runs.items():
        for (start, team), following in zip(periods, periods[1:] + [None]):
            end = following and following[0] - dt.timedelta(1)
            inside = [r for day, r in sales[seller] if start <= day and (end is None or day <= end)]
            expected.add((seller, team, start, end, len(inside), D(sum(inside))))
    got = history.seller_team_history(clean).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_latest_version_restatement(spark):
    # Made-up later versions: one sale is returned, another cancelled, and one has an unreadable price.
    later = {"X3": {21: "Devolvido"}, "X5": {21: " Cancelado"}, "X6": {13: "ten"}}
    rows = ROWS + [[later[r[0]].get(i, v) for i, v in enumerate(r)] for r in ROWS if r[0] in later]
    got = {r.month: tuple(r)[1:] for r in history.latest_version_restatement(extract(spark, rows)).collect()}
    assert got == {
        "2023-01": (0, 1, D("0.00"), D("100.00"), 0, 0, 1),
        "2023-02": (1, 1, D("180.00"), D("180.00"), 0, 0, 0),
        "2024-02": (1, 1, D("300.00"), D("-300.00"), 1, 0, 0),
        "2024-03": (3, 2, D("-80.95"), D("-80.95"), 0, 1, 0),
    }
    assert history.latest_version_restatement(extract(spark, [])).count() == 0
