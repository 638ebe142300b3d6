"""Column builders on small made-up values, including unusual white space and signs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallystar.functions.labels import percent_label, points_label
from tallystar.functions.parse import is_decimal_text, parse_date, parse_integer
from tallystar.functions.text import strip_unicode, title_letter_runs


def _one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_strip_unicode_removes_every_white_space_kind(spark):
    values = ["\t a b \n", " x　", "\x1cy\x1f", " z ", "  ", None, "​keep​"]
    assert _one(spark, strip_unicode("v"), values) == ["a b", "x", "y", "z", "", None, "​keep​"]
    assert [v.strip() if v is not None else None for v in values[:-1]] == _one(spark, strip_unicode("v"), values[:-1])


def test_title_letter_runs(spark):
    values = ["centro-oeste", "SUDESTE", "são paulo", "norte1sul", None, "d'oeste"]
    assert _one(spark, title_letter_runs("v"), values) == ["Centro-Oeste", "Sudeste", "São Paulo", "Norte1Sul", None, "D'Oeste"]


def test_parsing_rules(spark):
    assert _one(spark, parse_date("v").cast("string"), ["2024-02-29", "2023-02-30", "2023-2-3", " 2023-01-01", "20230715"]) == [
        "2024-02-29", None, None, None, None]
    assert _one(spark, parse_integer("v"), ["3.0", "2.7", "-2.7", "abc", "2,5", "- 1"]) == [3, 2, -2, None, None, None]
    assert _one(spark, is_decimal_text("v"), ["12.90", "R$ 12,90", "12.9.0", "0"]) == [True, False, False, True]


def test_labels(spark):
    got = _one(spark, percent_label(F.col("v")), [0.666666, -0.25, 0.0, None, 0.004999], "v double")
    assert got == ["▲ 66,67% vs. ano anterior", "▼ 25,00% vs. ano anterior", "▲ 0,00% vs. ano anterior", None,
                   "▲ 0,50% vs. ano anterior"]
    assert _one(spark, points_label(F.col("v")), [0.03, -1234.5], "v double") == [
        "▲ 0,03 p.p. vs. ano anterior", "▼ 1234,50 p.p. vs. ano anterior"]
