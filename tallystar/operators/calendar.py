"""Calendar construction: a gap-free day spine and its attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_spine(dates: DataFrame, date_col: str, out_col: str = "date") -> DataFrame:
    """Every day from the smallest to the largest non-null ``date_col``, inclusive.

    The bounds come from one global aggregate (a single row); the days are
    generated by ``sequence`` and ``explode``. No rows when there are no dates.
    """
    bounds = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(out_col)
    )


def date_key(d: Column) -> Column:
    """Integer yyyyMMdd key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_index(d: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return F.year(d) * 12 + F.month(d) - 1


def key_date(key: Column) -> Column:
    """The date of an integer yyyyMMdd key."""
    return F.make_date(F.floor(key / 10000).cast("int"), (F.floor(key / 100) % 100).cast("int"), (key % 100).cast("int"))


def calendar_columns(d: Column) -> dict[str, Column]:
    """Key, year, quarter, month and weekday attributes of a date, by name.

    Weekdays count from Monday = 1; names are full English names.
    """
    return {
        "date_id": date_key(d),
        "date": d,
        "year": F.year(d).cast("smallint"),
        "quarter": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
        "month_number": F.month(d).cast("smallint"),
        "month_name": F.date_format(d, "MMMM"),
        "year_month": F.date_format(d, "yyyy-MM"),
        "day": F.dayofmonth(d).cast("smallint"),
        "weekday_number": (F.weekday(d) + 1).cast("smallint"),
        "weekday_name": F.date_format(d, "EEEE"),
        "is_weekend": F.weekday(d) >= 5,
    }


def calendar_attributes(spine: DataFrame, date_col: str = "date") -> DataFrame:
    """The calendar attributes of each day."""
    return spine.select(*[c.alias(name) for name, c in calendar_columns(F.col(date_col)).items()])


def with_calendar(sales: DataFrame, *names: str) -> DataFrame:
    """Sales that have a date, with the named calendar attributes.

    The date key tells them all, so no join with the calendar is needed, whose
    first and last day would take another pass over the sales.
    """
    known = calendar_columns(key_date(F.col("date_id")))
    return sales.where(F.col("date_id").isNotNull()).withColumns({n: known[n] for n in names})
