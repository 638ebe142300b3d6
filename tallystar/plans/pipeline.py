"""End-to-end runs: validate, clean, model, check and publish the star.

A run fails before writing anything when a check reports a violation; the
previously published tables then stay current. Counts are taken from the
tables as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.plans import quality
from tallystar.plans.cleaning import clean_sales
from tallystar.plans.star import Star, star_from_clean
from tallystar.schema import FILE_ORDER, STAR_SCHEMAS
from tallystar.sources import csv_text
from tallystar.sources.star_store import StarStore

STAGE_SCHEMA = T.StructType([T.StructField("stage", T.StringType()), T.StructField("row_count", T.LongType())])
TABLE_COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])

# CSV layout of exported star tables: headed, double-quoted with doubled quotes,
# nulls as empty fields and empty text as a quoted empty field.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
               "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# What a quoted empty field reads as, to tell it from a null.
EMPTY_TEXT = "\ue000"
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": EMPTY_TEXT, "dateFormat": "yyyy-MM-dd",
                    "multiLine": "true", "enforceSchema": "true"}


def validate_extract(raw: DataFrame, order: Sequence[str] = FILE_ORDER) -> None:
    """Raise when required columns are missing, keys are null or kept rows do not convert."""
    missing = quality.missing_required_columns(raw.columns)
    if missing:
        raise quality.ValidationError(f"missing required columns: {missing}")
    nulls = quality.check_null_keys(raw).where(F.col("null_rows") > 0).collect()
    if nulls:
        raise quality.ValidationError(f"null keys: {[r.asDict() for r in nulls]}")
    bad = quality.check_type_coercions(raw, order).where(F.col("failures") > 0).collect()
    if bad:
        raise quality.ValidationError(f"unconvertible values in kept rows: {[r.asDict() for r in bad]}")


def validate_model(star: Star) -> None:
    """Raise on a repeated dimension key or a fact key without a dimension row."""
    repeated = quality.check_unique_keys(star)
    if dup := repeated.limit(10).collect():
        raise quality.ValidationError(f"{repeated.count()} repeated dimension keys, such as {[r.asDict() for r in dup]}")
    orphans = quality.check_foreign_keys(star).where(F.col("orphan_rows") > 0).collect()
    if orphans:
        raise quality.ValidationError(f"fact keys without dimension rows: {[r.asDict() for r in orphans]}")


def build_star_schema(spark: SparkSession, raw: DataFrame, store: StarStore,
                      order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Full rebuild of the six star tables from a raw extract; returns per-stage row counts.

    The cleaned rows are persisted once (memory, spilling to disk) because the
    five dimensions, the fact and the checks all read them.
    """
    validate_extract(raw, order)
    clean = clean_sales(raw, order, whole=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        star = star_from_clean(clean)
        validate_model(star)
        run = store.new_run()
        tables = star.tables()
        store.write(run, tables)
        store.publish(run, list(tables))
        head = raw.agg(F.count(F.lit(1)).alias("raw"), F.count_distinct("sale_id").alias("dedup")).first()
        counts = [("raw", head.raw), ("deduplicated", head.dedup), ("clean", clean.count())]
    finally:
        clean.unpersist()
    for name in ["dim_customer", "dim_product", "dim_seller", "dim_region", "dim_date", "fact_sales"]:
        counts.append((name, store.read(name, run=run).count()))
    return spark.createDataFrame(counts, STAGE_SCHEMA)


def publish_star_tables(spark: SparkSession, raw: DataFrame, store: StarStore) -> DataFrame:
    """Build the six typed tables and publish them as the current version; returns row counts."""
    clean = clean_sales(raw, whole=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run, tables = store.new_run(), star_from_clean(clean).tables()
        store.write(run, tables)
    finally:
        clean.unpersist()
    store.publish(run, list(tables))
    return spark.createDataFrame([(n, store.read(n, run=run).count()) for n in tables], TABLE_COUNT_SCHEMA)


def stored_star(store: StarStore) -> Star:
    """The current published tables, for queries that need no extract."""
    run = store.current_run()
    return Star(**{name: store.read(name, run=run) for name in STAR_SCHEMAS})


def export_star_csv(spark: SparkSession, star: Star, store: StarStore) -> DataFrame:
    """Write the six tables as headed CSV folders (a new published version); returns data lines written."""
    csv_store = StarStore(spark, store.root, "csv", CSV_OPTIONS)
    run = csv_store.new_run()
    tables = star.tables()
    csv_store.write(run, tables)
    csv_store.publish(run, list(tables))
    reader = StarStore(spark, store.root, "csv", CSV_READ_OPTIONS)
    counts = [(n, reader.read(n, STAR_SCHEMAS[n], run=run).count()) for n in tables]
    return spark.createDataFrame(counts, T.StructType([T.StructField("table_name", T.StringType()),
                                                       T.StructField("rows_written", T.LongType())]))


def read_star_csv(spark: SparkSession, csv_root: str) -> dict[str, DataFrame]:
    """The current exported CSV tables bound by position to their fixed schemas.

    Values are read as text and converted with the column types, failing on
    any value that does not convert; decimals round half away from zero.
    """
    csv_store = StarStore(spark, csv_root, "csv", {**CSV_READ_OPTIONS, "mode": "FAILFAST"})
    out = {}
    for name, schema in STAR_SCHEMAS.items():
        text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        text = csv_store.read(name, text_schema)
        out[name] = text.select(*[
            (F.when(F.col(f.name) == EMPTY_TEXT, "").otherwise(F.col(f.name)) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast(
                "decimal(38,10)" if isinstance(f.dataType, T.DecimalType) else f.dataType
            ).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ])
    return out


def load_star_csv(spark: SparkSession, csv_root: str, store: StarStore) -> DataFrame:
    """Load the exported CSVs into typed tables (a new published version) and count constraint violations."""
    loaded = read_star_csv(spark, csv_root)
    run = store.new_run()
    store.write(run, loaded)
    store.publish(run, list(loaded))
    typed = {n: store.read(n, run=run) for n in loaded}
    return quality.check_table_contract(typed)


def quarantine_run(spark: SparkSession, raw: DataFrame, store: StarStore) -> DataFrame:
    """Clean without failing: write failing rows to ``quarantine`` and the fact of passing kept rows.

    Returns the quarantine table as written.
    """
    marked = quality.mark_rows(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine = quality.quarantine_rows(marked)
        passing = quality.passing_kept_rows(marked)
        fact = star_from_clean(clean_sales(passing)).tables()["fact_sales"]
        run = store.new_run()
        store.write(run, {"quarantine": quarantine, "fact_sales": fact})
        store.publish(run, ["quarantine", "fact_sales"])
    finally:
        marked.unpersist()
    return store.read("quarantine", run=run)


def build_star_from_csv(spark: SparkSession, lines: DataFrame, store: StarStore) -> DataFrame:
    """From raw CSV lines: parse, reject files lacking required columns, then run the full rebuild.

    Records are parsed once and kept (memory, spilling to disk) because the
    header check, the validation and the build all read them.
    """
    recs = csv_text.records(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        heads = csv_text.headers(recs)
        rejected = csv_text.missing_columns(heads).select("file_name").distinct()
        parsed = csv_text.parse_extract_text(lines, recs).join(rejected, "file_name", "left_anti")
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        file_counts = lines.agg(F.count_distinct("file_name").alias("files")).first().files
        rejected_count = rejected.count()
        stages = build_star_schema(spark, parsed, store, order=["file_name", "record_no"])
        head = spark.createDataFrame([("files", file_counts), ("rejected_files", rejected_count)], STAGE_SCHEMA)
        out = head.unionByName(stages).collect()
        parsed.unpersist()
    finally:
        recs.unpersist()
    return spark.createDataFrame(out, STAGE_SCHEMA)


def load_constrained(spark: SparkSession, tables: dict[str, DataFrame], store: StarStore) -> DataFrame:
    """Replace the store's six tables together if every row keeps the constraints, else leave them as they are.

    Returns table_name, offered_rows, broken_rows and stored_rows, the rows in
    the stored table afterwards.
    """
    counts = [quality.broken_rows(name, tables).first() for name in tables]
    if not any(r.broken_rows for r in counts):
        run = store.new_run()
        store.write(run, tables)
        store.publish(run, list(tables))
    current = store.current_run()
    rows = [(*r, store.read(r.table_name, run=current).count() if current else 0) for r in counts]
    return spark.createDataFrame(rows, "table_name string, offered_rows bigint, broken_rows bigint, stored_rows bigint")
