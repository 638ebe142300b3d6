"""Audits of the raw extract: copies, statuses, lateness, profiles and votes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.parse import parse_date
from tallystar.functions.text import blank_to_null, nfc, normalize_status, strip_unicode
from tallystar.operators.dedup import first_position_per_key
from tallystar.operators.packing import packed
from tallystar.operators.vote import vote_counts
from tallystar.plans.cleaning import is_cancelled, kept_rows
from tallystar.schema import CANCELLED_STATUS, FILE_ORDER, REQUIRED_COLUMNS, RETURNED_STATUS


def dedup_keep_first(raw: DataFrame) -> DataFrame:
    """Per sale_id: file and line of its first row in file order, and its number of raw rows."""
    first = first_position_per_key(raw, "sale_id", FILE_ORDER)
    return first.select("sale_id", "extract_file", "line_no", "copies")


def status_treatment(status: str = "order_status"):
    """How the cleaning rules treat a raw status: cancelled, dropped, returned or sale."""
    s = normalize_status(status)
    return (
        F.when(F.col(status).isNull(), "dropped")
        .when(s == CANCELLED_STATUS, "cancelled")
        .when(s == RETURNED_STATUS, "returned")
        .otherwise("sale")
    )


def status_vocabulary(raw: DataFrame) -> DataFrame:
    """Every raw status spelling, its treatment, and raw and kept row counts."""
    kept = kept_rows(raw).select("order_status").withColumn("_kept", F.lit(1))
    all_rows = raw.select("order_status").withColumn("_kept", F.lit(0))
    both = all_rows.unionByName(kept)
    return both.groupBy("order_status").agg(
        F.count_if(F.col("_kept") == 0).alias("raw_rows"),
        F.count_if(F.col("_kept") == 1).alias("kept_rows"),
    ).select("order_status", status_treatment().alias("treatment"), "raw_rows", "kept_rows")


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Sale ids whose copies disagree in the 22 columns, with first and last status.

    One aggregate per sale_id with a map-side partial step: the first and last
    rows are the min and max of a struct led by the file-order columns, and
    versions count distinct rows as packed text (two nulls compare equal).
    """
    order = [F.col(c) for c in FILE_ORDER]
    status_key = normalize_status("order_status")
    df = raw.where(F.col("sale_id").isNotNull())
    agg = df.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(packed([c for c in REQUIRED_COLUMNS if c != "sale_id"])).alias("versions"),
        F.min(F.struct(*order, F.col("order_status"))).alias("_first"),
        F.max(F.struct(*order, F.col("order_status"))).alias("_last"),
        F.bool_or(status_key != CANCELLED_STATUS).alias("_some_not_cancelled"),
    )
    first_cancelled = normalize_status(F.col("_first.order_status")) == CANCELLED_STATUS
    return agg.where(F.col("versions") >= 2).select(
        "sale_id", "copies", "versions",
        F.col("_first.order_status").alias("first_status"),
        F.col("_last.order_status").alias("last_status"),
        F.coalesce(first_cancelled & F.col("_some_not_cancelled"), F.lit(False)).alias("kept_cancelled"),
    )


def late_arrivals_report(raw: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Per delivered file: rows, unparsed dates, rows later than the threshold, and the largest delay."""
    delay = F.datediff(F.to_date("ingested_at"), parse_date("sale_date"))
    return raw.groupBy("extract_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay.isNull()).alias("unparsed_rows"),
        F.count_if(delay > threshold_days).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def extract_profile(raw: DataFrame) -> DataFrame:
    """Per extract column: nulls, blanks, padded values, distinct raw and cleaned values, longest value.

    All 22 columns are unpivoted into (column, value) rows and counted, so that
    each distinct value is trimmed and normalised once, however often it occurs.
    """
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in REQUIRED_COLUMNS
    ])).alias("_p")).select("_p.column_name", "_p.value")
    values = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    trimmed = strip_unicode("value")
    clean = nfc(F.lower(blank_to_null(trimmed)))

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return values.groupBy("column_name").agg(
        rows_where(F.col("value").isNull()).alias("null_count"),
        rows_where(trimmed == "").alias("blank_count"),
        rows_where((trimmed != "") & (trimmed != F.col("value"))).alias("padded_count"),
        F.count("value").alias("distinct_raw"),
        F.count_distinct(clean).alias("distinct_clean"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )


def cancellation_rate_by_channel(raw: DataFrame) -> DataFrame:
    """Per trimmed channel of the kept rows: orders, cancelled, no-status rows and cancel rate."""
    kept = kept_rows(raw)
    s = normalize_status("order_status")
    agg = kept.groupBy(strip_unicode("channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(s == CANCELLED_STATUS).alias("cancelled"),
        F.count_if(F.col("order_status").isNull()).alias("no_status"),
    )
    return agg.withColumn("cancel_rate", F.col("cancelled") / F.col("orders"))


def extract_reconciliation(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Per sale month: raw, kept, cancelled and fact rows, returns and fact revenue.

    The three row sets are tagged and unioned, then counted by one grouped
    aggregate.
    """
    month = F.date_format(parse_date("sale_date"), "yyyy-MM")
    raw_t = raw.select(month.alias("month"), F.lit("raw").alias("kind"), F.lit(False).alias("flag"),
                       F.lit(None).cast("decimal(14,2)").alias("net_revenue"))
    kept_t = kept_rows(raw).select(month.alias("month"), F.lit("kept").alias("kind"), is_cancelled().alias("flag"),
                                   F.lit(None).cast("decimal(14,2)").alias("net_revenue"))
    key = F.col("date_id").cast("string")
    fact_month = F.concat(F.substring(key, 1, 4), F.lit("-"), F.substring(key, 5, 2))
    fact_t = fact.select(fact_month.alias("month"), F.lit("fact").alias("kind"),
                         (normalize_status("order_status") == RETURNED_STATUS).alias("flag"), "net_revenue")
    rows = raw_t.unionByName(kept_t).unionByName(fact_t)
    kind = F.col("kind")
    return rows.groupBy("month").agg(
        F.count_if(kind == "raw").alias("raw_rows"),
        F.count_if(kind == "kept").alias("kept_rows"),
        F.count_if((kind == "kept") & F.col("flag")).alias("cancelled_rows"),
        F.count_if(kind == "fact").alias("fact_rows"),
        F.count_if((kind == "fact") & F.col("flag")).alias("returns"),
        F.sum("net_revenue").cast("decimal(24,2)").alias("revenue"),
    )


# Dimension attributes voted on, by dimension: (key, {output attribute: clean column}).
VOTED_ATTRIBUTES = {
    "dim_customer": ("customer_id", {"customer_name": "customer_name", "segment": "customer_segment", "city": "city", "state": "state"}),
    "dim_product": ("product_id", {"product_name": "product_name", "category": "category", "subcategory": "subcategory"}),
    "dim_seller": ("seller_id", {"seller_name": "seller_name", "seller_team": "seller_team"}),
    "dim_region": ("region_id", {"region": "region", "state": "state"}),
}


def dimension_vote_conflicts(clean: DataFrame) -> DataFrame:
    """Entities whose attribute has several candidate values: winner, its votes and the runner-up's.

    Votes of every dimension are counted in one unpivoted aggregate; the top
    two per (dimension, entity, attribute) come from a ranked window that Spark
    limits per group before the shuffle.
    """
    parts = []
    for dim, (key, attrs) in VOTED_ATTRIBUTES.items():
        renamed = clean.select(F.col(key).alias("entity_id"), *[F.col(src).alias(dst) for dst, src in attrs.items()])
        votes = vote_counts(renamed, "entity_id", list(attrs))
        parts.append(votes.withColumn("dimension", F.lit(dim)))
    votes = parts[0]
    for p in parts[1:]:
        votes = votes.unionByName(p)
    group = ["dimension", "entity_id", "attribute"]
    w = Window.partitionBy(*group).orderBy(F.col("votes").desc(), F.col("value").asc())
    ranked = votes.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2)
    candidates = votes.groupBy(*group).agg(F.count(F.lit(1)).alias("candidates")).where(F.col("candidates") >= 2)
    top = ranked.groupBy(*group).agg(
        F.max(F.when(F.col("_rank") == 1, F.col("value"))).alias("winner"),
        F.max(F.when(F.col("_rank") == 1, F.col("votes"))).alias("winner_votes"),
        F.max(F.when(F.col("_rank") == 2, F.col("votes"))).alias("runner_up_votes"),
    )
    return candidates.join(top, group).select(
        "dimension", F.col("entity_id").cast("bigint"), "attribute", "candidates", "winner",
        "winner_votes", "runner_up_votes", (F.col("winner_votes") == F.col("runner_up_votes")).alias("tied"),
    )


def modal_values(clean: DataFrame) -> DataFrame:
    """(dimension, entity_id, attribute, value, votes): each attribute's winning value.

    The most frequent non-empty value wins, ties to the smallest code point;
    an entity without candidates gets Unknown with 0 votes.
    """
    parts = []
    for dim, (key, attrs) in VOTED_ATTRIBUTES.items():
        stacked = clean.where(F.col(key).isNotNull()).select(
            F.lit(dim).alias("dimension"), F.col(key).alias("entity_id"),
            F.explode(F.array(*[F.struct(F.lit(dst).alias("attribute"), blank_to_null(F.col(src)).alias("value"))
                                for dst, src in attrs.items()])).alias("_a"))
        parts.append(stacked.select("dimension", "entity_id", "_a.attribute", "_a.value"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counted = rows.groupBy("dimension", "entity_id", "attribute", "value").agg(F.count("value").alias("votes"))
    best = counted.groupBy("dimension", "entity_id", "attribute").agg(
        F.min(F.struct((-F.col("votes")).alias("neg"), F.col("value"))).alias("_b"))
    return best.select("dimension", F.col("entity_id").cast("bigint"), "attribute",
                       F.coalesce(F.col("_b.value"), F.lit("Unknown")).alias("value"),
                       (-F.col("_b.neg")).cast("bigint").alias("votes"))
