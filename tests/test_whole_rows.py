"""Rows that are shuffled whole travel with their texts packed."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from tallystar import jobs
from tallystar.operators.dedup import first_per_key, frequent_values, whole_first_per_key
from tallystar.plans.cleaning import clean_sales

from conftest import rows_of
from handmade import extract


def test_packed_texts_come_back_as_they_were(spark):
    # Made-up texts with the characters that packing uses itself.
    odd = ["", None, "\x01", "\x02", "\x02e", "a\x02s\x01", " x ", "\n\u0301é"]
    rows = [(f"k{i % 5}", i, a, b) for i, (a, b) in enumerate((a, b) for a in odd for b in odd)] + [(None, 99, "no key", "")]
    df = spark.createDataFrame(rows, "id string, place int, a string, b string")
    spread = df.withColumn("id", F.when(F.col("id").isNotNull(), F.concat("id", F.lit("-"), F.floor(F.col("place") / 10))))
    for table in (df, spread):
        got = whole_first_per_key(table, "id", ["place"])
        assert got.columns == df.columns and rows_of(got) == rows_of(first_per_key(table, "id", ["place"]))


def test_whole_clean_rows_equal_pruned_ones_and_shuffle_fewer_columns(spark):
    raw = extract(spark)
    whole = clean_sales(raw, whole=True)
    assert rows_of(whole) == rows_of(clean_sales(raw))
    plan = io.StringIO()
    with redirect_stdout(plan):
        whole.explain()
    exchange = next(line for line in plan.getvalue().splitlines() if "Window [" in line)
    assert exchange and "_texts" in plan.getvalue().split(exchange)[1]


def test_whole_rows_are_dealt_by_key_before_they_are_sorted(spark):
    plan = io.StringIO()
    with redirect_stdout(plan):
        whole_first_per_key(extract(spark), "sale_id", ["line_no"]).explain()
    dealt, read = plan.getvalue().split("Exchange")
    assert "Sort" in dealt and "Sort" not in read and "WindowGroupLimit" not in read


def test_a_key_with_many_copies_is_cut_down_before_it_is_dealt(spark):
    key = F.when(F.col("id") % 4 == 0, "often").when(F.col("id") % 7 != 0, F.concat(F.lit("k"), F.floor(F.col("id") / 2)))
    df = spark.range(60000).select(key.alias("key"), (-F.col("id")).alias("place"), F.col("id").cast("string").alias("a"), F.lit("b").alias("b"))
    assert frequent_values(df, "key") == ["often"] and frequent_values(df.where("key != 'often'"), "key") == [] == frequent_values(df.limit(0), "key")
    plan, first = io.StringIO(), whole_first_per_key(df, "key", ["place"])
    with redirect_stdout(plan):
        first.explain()
    assert any("WindowGroupLimit" in part.split("Range")[0] for part in plan.getvalue().split("Exchange")[1:])
    assert rows_of(first) == rows_of(first_per_key(df, "key", ["place"]))


def test_returns_are_matched_over_stored_sales_without_names(spark, sf001, monkeypatch):
    given, match = [], jobs.reports.match_returns_to_sales
    monkeypatch.setattr(jobs.reports, "match_returns_to_sales", lambda fact: given.append(fact) or match(fact))
    found, pruned = jobs.match_returns_to_sales(spark, sf001), jobs.fact_sales(spark, sf001)
    assert rows_of(given[0].select(pruned.columns)) == rows_of(pruned)
    assert rows_of(found) == rows_of(match(pruned))
    stored = spark.read.parquet(*given[0].inputFiles()).columns
    assert "channel" in stored and not {"customer_name", "product_name", "seller_name", "city"} & set(stored)
