"""Keep-first deduplication in an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators.packing import pack_texts, unpack_texts


def first_per_key(df: DataFrame, key: str, order: Sequence[str], last: bool = False) -> DataFrame:
    """The first row of each ``key`` value by ``order`` ascending, or the last one; null keys are dropped.

    Planned as ``row_number() == 1``, which Spark turns into a group limit on
    both sides of the shuffle, so a key with many copies sends one row per map
    task rather than all of them. Rows tied on the whole order are exact copies
    by contract, so any of them may stand first.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_first() if last else F.col(c).asc_nulls_last() for c in order])
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_first_rank", F.row_number().over(w))
        .where(F.col("_first_rank") == 1)
        .drop("_first_rank")
    )


def frequent_values(df: DataFrame, column: str, share: float = 0.001, least: int = 10_000) -> list:
    """The values that at least ``share`` of all rows have, and ``least`` rows; at most 1 / ``share`` values.

    Each task keeps a sketch of bounded size, so values just at the limit may
    be left out or included.
    """
    most = int(1 / share)
    known = df.where(F.col(column).isNotNull())
    found = known.select(F.col(column).alias("v")).agg(F.expr(f"approx_top_k(v, {most}, {10 * most})").alias("items"), F.count(F.lit(1)).alias("n")).first()
    return [i["item"] for i in found["items"] or [] if i["count"] >= max(least, share * found["n"])]


def whole_first_per_key(df: DataFrame, key: str, order: Sequence[str], read_once: bool = False) -> DataFrame:
    """``first_per_key`` for callers that need every column.

    The texts of a row travel as one value, which about halves what is sorted
    and shuffled. Callers that use few columns should take ``first_per_key``,
    since Spark can't leave out columns of a packed row.

    Rows are dealt out by key before they are sorted: sorting all whole rows
    that a task reads would spill them. Only keys with a large share of the
    rows are cut down to one row for each task first. Finding these reads the
    keys once more; with ``read_once``, for small tables that are costly to
    read, every key is cut down instead.
    """
    texts = [c for c, kind in df.dtypes if kind == "string" and c != key and c not in order]
    rows = pack_texts(df, texts) if len(texts) > 1 else df
    if read_once:
        first = first_per_key(rows, key, order)
    else:
        often = frequent_values(df, key)
        first = first_per_key(rows.where(~F.col(key).isin(often)).repartition(key), key, order)
        if often:
            first = first.unionByName(first_per_key(rows.where(F.col(key).isin(often)), key, order))
    return (unpack_texts(first, texts) if len(texts) > 1 else first).select(df.columns)


def first_position_per_key(df: DataFrame, key: str, order: Sequence[str], count_name: str = "copies") -> DataFrame:
    """Per key: the ``order`` columns of its first row and the number of rows.

    One hash aggregate with a map-side partial step, so hot keys are combined
    before the shuffle.
    """
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("_first")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(first, F.count(F.lit(1)).alias(count_name))
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in order], count_name)
    )
