"""Most-frequent-value votes for dimension attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.text import blank_to_null


def modal_value(c: str | Column, default: str = "Unknown") -> Column:
    """Most frequent non-null, non-empty value; ties go to the smallest code point.

    Spark compares strings by UTF-8 bytes, which is code point order, and
    ``mode(..., deterministic=True)`` returns the lowest of the tied values.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.mode(blank_to_null(col), deterministic=True), F.lit(default))


def vote_counts(df: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Long table (key, attribute, value, votes) of non-empty attribute values.

    All attributes are unpivoted first so one shuffle counts every vote; the
    aggregate combines map-side, so a hot key costs one row per value and task.
    """
    stacked = df.select(
        F.col(key),
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("attribute"), blank_to_null(F.col(a)).alias("value"))
            for a in attributes
        ])).alias("_v"),
    ).select(key, "_v.attribute", "_v.value")
    return (
        stacked.where(F.col(key).isNotNull() & F.col("value").isNotNull())
        .groupBy(key, "attribute", "value")
        .agg(F.count(F.lit(1)).alias("votes"))
    )
