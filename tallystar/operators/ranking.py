"""Ordering operators: distributed running totals and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, order: Sequence[Column], value: str, position_col: str = "position",
                  total_col: str = "cumulative", grand_col: str | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Global 1-based position and running sum of ``value`` in a total ``order``.

    A plain ``Window.orderBy`` moves every row into one task. Instead the rows
    are range-partitioned on the order, each partition numbers and sums its own
    rows, and a table of per-partition counts and sums (one row per partition)
    gives the offsets, so the work stays spread over all tasks. ``order`` must
    be total (no ties), or positions of tied rows are arbitrary. ``grand_col``
    optionally adds the sum over all rows.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # Range bounds come from sampling; a reliable checkpoint fixes each row's
    # partition id so both passes below see the same assignment.
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local = Window.partitionBy("_pid").orderBy(*order)
    running = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ranged.withColumns({
        "_local_pos": F.row_number().over(local),
        "_local_sum": F.sum(value).over(running),
    })
    per_part = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_pos_off"),
        F.sum("_s").over(before).alias("_sum_off"),
        F.sum("_s").over(Window.partitionBy()).alias("_grand"),
    )
    joined = numbered.join(F.broadcast(offsets), "_pid")
    out = joined.withColumns({
        position_col: (F.col("_local_pos") + F.col("_pos_off")).cast("bigint"),
        total_col: F.col("_local_sum") + F.coalesce(F.col("_sum_off"), F.lit(0)),
    })
    if grand_col:
        out = out.withColumnRenamed("_grand", grand_col)
    return out.drop("_pid", "_local_pos", "_local_sum", "_pos_off", "_sum_off", "_grand")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (row_number, so ranks are unique)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def chunked_running_sum(df: DataFrame, group: str, position: str | Sequence[str], value: Column, out: str,
                        chunk_rows: int = 1 << 16, chunk: str | None = None) -> DataFrame:
    """Inclusive running sum of ``value`` within each group, ordered by ``position``.

    Rows are cut into chunks, so no window sees more than one chunk even when
    one group holds most of the data: by default fixed-size ranges of an
    integer ``position``, or the given ``chunk`` column when chunks are
    ordered and every chunk's rows come after the previous chunk's (such as
    the file blocks of a text scan). Each chunk sums its own rows; a second,
    much smaller running sum over the chunk totals (one row per chunk) gives
    each chunk its offset. Nothing depends on sampling or partition ids.
    """
    order = [position] if isinstance(position, str) else list(position)
    chunk_expr = F.col(chunk) if chunk else F.floor(F.col(order[0]) / chunk_rows)
    local = Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_chunk", chunk_expr).withColumn("_v", value).withColumn("_local", F.sum("_v").over(local))
    totals = df.groupBy(group, "_chunk").agg(F.sum("_v").alias("_t"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_chunk", F.sum("_t").over(before).alias("_off"))
    joined = df.join(offsets, [group, "_chunk"], "left")
    return joined.withColumn(out, F.col("_local") + F.coalesce(F.col("_off"), F.lit(0))).drop("_chunk", "_v", "_local", "_off")


def chunked_last_value(df: DataFrame, group: str, position: Sequence[str], value: Column, out: str,
                       chunk_rows: int = 1 << 16, chunk: str | None = None) -> DataFrame:
    """The latest non-null ``value`` up to and with each row of its group, worked out in chunks as ``chunked_running_sum`` does."""
    order = list(position)
    chunk_expr = F.col(chunk) if chunk else F.floor(F.col(order[0]) / chunk_rows)
    local = Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_chunk", chunk_expr).withColumn("_v", value).withColumn("_local", F.last("_v", ignorenulls=True).over(local))
    ends = df.where(F.col("_v").isNotNull()).groupBy(group, "_chunk").agg(F.max_by("_v", F.struct(*order)).alias("_t"))
    chunks = df.select(group, "_chunk").distinct().join(ends, [group, "_chunk"], "left")
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(group, "_chunk", F.last("_t", ignorenulls=True).over(before).alias("_off"))
    joined = df.join(offsets, [group, "_chunk"], "left")
    return joined.withColumn(out, F.coalesce("_local", "_off")).drop("_chunk", "_v", "_local", "_off")
