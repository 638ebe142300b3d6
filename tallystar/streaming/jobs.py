"""Streaming jobs over a folder of arriving extract files.

Sources are file streams read oldest file first; every job writes below a
checkpoint folder, so a stopped query restarts where it left off. Per-batch
outputs are written to a folder named after the batch id, so a batch that is
run again after a failure replaces only its own earlier output.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.money import percent
from tallystar.plans.cleaning import is_cancelled, typed_rows
from tallystar.plans.star import fact_sales
from tallystar.schema import FILE_ORDER, REQUIRED_COLUMNS
from tallystar.streaming.first_seen import new_first_copies, read_if_present

#: Texts of a sale that monthly totals are made of.
MONTHLY_TEXTS = ["sale_date", "customer_id", "order_status", "unit_price", "quantity", "discount_pct", "unit_cost"]
EXTRACT_DDL = ", ".join(f"{c} string" for c in REQUIRED_COLUMNS) + ", extract_file string, line_no bigint, ingested_at timestamp_ntz"


def extract_stream(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """The extract files of ``folder`` as a stream, oldest file first; without ``files_per_batch``, all that have arrived are one batch."""
    stream = spark.readStream.schema(EXTRACT_DDL).option("latestFirst", "false")
    return (stream.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else stream).parquet(folder)


def fact_rows(first: DataFrame) -> DataFrame:
    """Fact rows of first copies that are not cancelled and have a status."""
    return fact_sales(typed_rows(first.where(~is_cancelled())))


def _run(spark: SparkSession, folder: str, state_dir: str, files_per_batch: int | None, apply: Callable[[DataFrame, int], None]) -> None:
    query = (extract_stream(spark, folder, files_per_batch).writeStream.foreachBatch(apply)
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint")).trigger(availableNow=True).start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def stream_extract_to_fact(spark: SparkSession, folder: str, state_dir: str, files_per_batch: int | None = 1) -> str:
    """Maintain the sales fact from arriving files; returns the path of its Parquet files, a folder for each batch.

    Seen ids and fact rows are stored under their batch's number below
    ``state_dir``. A batch that runs again after a stop replaces its own rows,
    so a restart neither loses nor repeats a sale.
    """
    out, seen_dir = os.path.join(state_dir, "fact_sales"), os.path.join(state_dir, "seen_sales")

    def apply(batch: DataFrame, batch_id: int) -> None:
        first = new_first_copies(batch, batch_id, seen_dir)
        try:
            fact_rows(first).write.mode("overwrite").parquet(os.path.join(out, f"batch-{batch_id}"))
        finally:
            first.unpersist()

    _run(spark, folder, state_dir, files_per_batch, apply)
    return os.path.join(out, "*")


def stream_monthly_revenue(spark: SparkSession, folder: str, state_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Keep monthly totals current from arriving files, late sales included; returns the totals.

    Each batch appends per-month deltas of the additive totals, and the
    (month, customer) pairs not seen before, so a month touched by a late
    sale is updated without rereading other months.
    """
    deltas_dir = os.path.join(state_dir, "monthly_deltas")
    pairs_dir, seen_dir = os.path.join(state_dir, "month_customers"), os.path.join(state_dir, "seen_sales")

    def apply(batch: DataFrame, batch_id: int) -> None:
        first = new_first_copies(batch.select("sale_id", *FILE_ORDER, *MONTHLY_TEXTS), batch_id, seen_dir)
        unused = {c: F.lit(None).cast("string") for c in REQUIRED_COLUMNS if c not in first.columns}
        # Rows without a sale date have no calendar month, as in the monthly view.
        fact = fact_rows(first.withColumns(unused)).where(F.col("date_id").isNotNull()).withColumn("year_month", F.concat(
            F.substring(F.col("date_id").cast("string"), 1, 4), F.lit("-"), F.substring(F.col("date_id").cast("string"), 5, 2)))
        fact = fact.select("year_month", "sale_id", "customer_id", "net_revenue", "gross_profit", "net_quantity").persist()
        try:
            months = [r.year_month for r in fact.select("year_month").distinct().collect()]
            pairs = fact.select("year_month", "customer_id").where(F.col("customer_id").isNotNull()).distinct()
            earlier = read_if_present(batch.sparkSession, pairs_dir)
            if months and earlier is not None:
                seen = (earlier.where(F.col("year_month").isin(months) & (F.col("batch") < batch_id))
                        .select("year_month", "customer_id"))
                pairs = pairs.join(seen, ["year_month", "customer_id"], "left_anti")
            pairs.write.mode("overwrite").parquet(os.path.join(pairs_dir, f"batch={batch_id}"))
            new_pairs = batch.sparkSession.read.parquet(os.path.join(pairs_dir, f"batch={batch_id}"))
            customers = new_pairs.groupBy("year_month").agg(F.count(F.lit(1)).alias("new_customers"))
            totals = fact.groupBy("year_month").agg(
                F.sum("net_revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit"),
                F.sum("net_quantity").alias("units"), F.count("sale_id").alias("transactions"))
            totals.join(customers, "year_month", "left").write.mode("overwrite").parquet(
                os.path.join(deltas_dir, f"batch={batch_id}"))
        finally:
            fact.unpersist()
            first.unpersist()

    _run(spark, folder, state_dir, files_per_batch, apply)
    return monthly_from_deltas(spark, deltas_dir)


def monthly_from_deltas(spark: SparkSession, deltas_dir: str) -> DataFrame:
    """Current monthly totals: the sum of every batch's deltas per month."""
    deltas = spark.read.parquet(deltas_dir)
    agg = deltas.groupBy("year_month").agg(
        F.sum("revenue").cast("decimal(24,2)").alias("revenue"),
        F.sum("gross_profit").cast("decimal(24,2)").alias("gross_profit"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.coalesce(F.sum("new_customers"), F.lit(0)).cast("bigint").alias("active_customers"),
    )
    first_day = F.to_date(F.concat(F.col("year_month"), F.lit("-01")))
    return agg.select(
        F.year(first_day).cast("smallint").alias("year"), F.month(first_day).cast("smallint").alias("month_number"),
        F.date_format(first_day, "MMMM").alias("month_name"), "year_month", "revenue", "gross_profit",
        percent("gross_profit", "revenue", zero=F.lit(0)).alias("margin_pct"),
        "units", "transactions", "active_customers",
    )


def stream_file_monitor(spark: SparkSession, folder: str, state_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Per arriving file: rows, reloaded rows, new sales, repeats of earlier sales and null ids.

    The lines of each file are remembered, so a file that is loaded again counts
    as reloaded however many batches lie between.
    """
    stats_dir, lines_dir = os.path.join(state_dir, "file_stats"), os.path.join(state_dir, "file_lines")
    seen_dir = os.path.join(state_dir, "seen_sales")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("sale_id", *FILE_ORDER)
        first = new_first_copies(batch, batch_id, seen_dir)
        marked = batch.withColumns({"copy": F.lit(1), "first": F.lit(0)}).unionByName(first.withColumns({"copy": F.lit(0), "first": F.lit(1)}))
        lines = marked.groupBy("extract_file", "line_no").agg(
            F.min("ingested_at").alias("ingested_at"), F.sum("copy").alias("copies"),
            F.max(F.col("sale_id").isNull().cast("int")).alias("null_id"), F.max("first").alias("first"),
        ).withColumn("new", F.lit(1)).persist()
        try:
            counted = lines
            earlier = read_if_present(batch.sparkSession, lines_dir)
            if earlier is not None:
                files = [r.extract_file for r in lines.select("extract_file").distinct().collect()]
                known = F.col("extract_file").isNull() | F.col("extract_file").isin([f for f in files if f is not None])
                seen = earlier.where(known & (F.col("batch") < batch_id)).select(
                    F.col("extract_file").alias("_file"), F.col("line_no").alias("_line"), F.lit(0).alias("_new"))
                same = F.col("extract_file").eqNullSafe(F.col("_file")) & F.col("line_no").eqNullSafe(F.col("_line"))
                counted = lines.join(seen, same, "left").withColumn("new", F.coalesce("_new", "new"))
            counted.where("new = 1").select("extract_file", "line_no").write.mode("overwrite").parquet(
                os.path.join(lines_dir, f"batch={batch_id}"))
            counted.groupBy("extract_file").agg(
                F.min("ingested_at").alias("ingested_at"),
                F.sum("copies").alias("rows"),
                F.sum(F.col("copies") - F.col("new")).alias("reload_rows"),
                F.sum("first").alias("new_sales"),
                F.sum(F.col("new") * (1 - F.col("null_id")) - F.col("first")).alias("repeat_rows"),
                F.sum(F.col("copies") * F.col("null_id")).alias("null_ids"),
            ).write.mode("overwrite").parquet(os.path.join(stats_dir, f"batch={batch_id}"))
        finally:
            lines.unpersist()
            first.unpersist()

    _run(spark, folder, state_dir, files_per_batch, apply)
    stats = spark.read.parquet(stats_dir)
    return stats.groupBy("extract_file").agg(
        F.min("ingested_at").alias("ingested_at"),
        *[F.sum(c).cast("bigint").alias(c) for c in ["rows", "reload_rows", "new_sales", "repeat_rows", "null_ids"]],
    )
