"""Single cleaning and derivation steps, shown on their own.

Each returns the sale_id with the step's input and output columns, so a step
can be inspected and tested apart from the rest of the cleaning. Parsing and
text steps see the kept first copies (cancelled included), as the cleaning
does; derived money columns are shown on clean rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.plans.cleaning import clean_sales, is_cancelled, kept_rows, typed_rows
from tallystar.schema import INTEGER_COLUMNS, TRIMMED_COLUMNS


def _typed(raw: DataFrame, *shown: str) -> DataFrame:
    """Typed kept rows, with the text that the ``shown`` columns had before as ``<column>_text``."""
    texts = {f"{c}_text": F.col(c) for c in shown}
    return typed_rows(kept_rows(raw).withColumns(texts), list(texts))


def parse_sale_date(raw: DataFrame) -> DataFrame:
    """Sale date text and the parsed date (null when not a real yyyy-MM-dd date)."""
    return _typed(raw, "sale_date").select("sale_id", "sale_date_text", "sale_date")


def coerce_integers(raw: DataFrame) -> DataFrame:
    """Ids and quantity as integers, fractions truncated, junk null."""
    return _typed(raw).select("sale_id", *INTEGER_COLUMNS)


def coerce_numerics(raw: DataFrame) -> DataFrame:
    """Price, cost and discount as exact decimals, junk null."""
    return _typed(raw).select("sale_id", "unit_price", "unit_cost", "discount_pct")


def trim_text(raw: DataFrame) -> DataFrame:
    """The twelve text columns with Unicode white space removed at both ends."""
    from tallystar.functions.text import strip_unicode
    return kept_rows(raw).select("sale_id", *[strip_unicode(c).alias(c) for c in TRIMMED_COLUMNS])


def normalize_state(raw: DataFrame) -> DataFrame:
    """Upper-cased state."""
    return _typed(raw, "state").select("sale_id", "state_text", "state")


def normalize_region(raw: DataFrame) -> DataFrame:
    """Region with every run of letters capitalised."""
    return _typed(raw, "region").select("sale_id", "region_text", "region")


def fill_missing_segment(raw: DataFrame) -> DataFrame:
    """Segment with null or empty values replaced by Unknown."""
    return _typed(raw, "customer_segment").select("sale_id", "customer_segment_text", "customer_segment")


def drop_cancelled(raw: DataFrame) -> DataFrame:
    """Kept rows left after removing cancelled and null-status rows."""
    return kept_rows(raw).where(~is_cancelled()).select("sale_id", "order_status")


DERIVED = ["movement_sign", "net_quantity", "gross_revenue", "discount_amount", "net_revenue",
           "total_cost", "gross_profit", "row_margin", "date_id"]


def derived_column(raw: DataFrame, column: str) -> DataFrame:
    """One derived column of the clean sales, by sale_id."""
    return clean_sales(raw).select("sale_id", column)
