"""The star schema: five dimensions and the sales fact, built from clean sales.

Every dimension attribute is voted on separately over the entity's clean
sales (most frequent value, ties to the smallest code point), so one row may
mix values of different sales. The fact rounds the exact clean values once,
half away from zero, to the stored scales.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.money import round_money
from tallystar.operators.calendar import calendar_attributes, date_spine
from tallystar.operators.vote import modal_value
from tallystar.plans.cleaning import clean_sales
from tallystar.schema import FILE_ORDER, STAR_SCHEMAS


def fact_sales(clean: DataFrame) -> DataFrame:
    """One row per clean sale with keys, channel, status and rounded money columns."""
    return clean.select(
        "sale_id",
        "date_id",
        "customer_id",
        "product_id",
        "seller_id",
        "region_id",
        "channel",
        "order_status",
        round_money("unit_price", 2, 12).alias("unit_price"),
        "quantity",
        "net_quantity",
        round_money("discount_pct", 4, 8).alias("discount_pct"),
        round_money("gross_revenue").alias("gross_revenue"),
        round_money("discount_amount").alias("discount_amount"),
        round_money("net_revenue").alias("net_revenue"),
        round_money("unit_cost", 2, 12).alias("unit_cost"),
        round_money("total_cost").alias("total_cost"),
        round_money("gross_profit").alias("gross_profit"),
        round_money("row_margin", 2, 8).alias("margin_pct"),
    )


def _voted(clean: DataFrame, key: str, attributes: dict[str, str]) -> DataFrame:
    return (
        clean.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[modal_value(src).alias(dst) for dst, src in attributes.items()])
    )


def dim_customer(clean: DataFrame) -> DataFrame:
    """One row per customer: voted name, segment, city and state."""
    return _voted(clean, "customer_id", {
        "customer_name": "customer_name", "segment": "customer_segment", "city": "city", "state": "state",
    })


def dim_product(clean: DataFrame) -> DataFrame:
    """One row per product: voted name, category and subcategory."""
    return _voted(clean, "product_id", {
        "product_name": "product_name", "category": "category", "subcategory": "subcategory",
    })


def dim_seller(clean: DataFrame) -> DataFrame:
    """One row per seller: voted name and team (the team of most sales, not the latest)."""
    return _voted(clean, "seller_id", {"seller_name": "seller_name", "seller_team": "seller_team"})


def dim_region(clean: DataFrame) -> DataFrame:
    """One row per region id of the sale: voted region name and state."""
    return _voted(clean, "region_id", {"region": "region", "state": "state"})


def dim_date(clean: DataFrame) -> DataFrame:
    """Every day from the first to the last clean sale date, with calendar attributes."""
    return calendar_attributes(date_spine(clean, "sale_date"))


# Dimension builders in publish order.
DIMENSION_BUILDERS = {
    "dim_region": dim_region,
    "dim_customer": dim_customer,
    "dim_product": dim_product,
    "dim_seller": dim_seller,
    "dim_date": dim_date,
}


@dataclass
class Star:
    """The six star tables as DataFrames."""

    fact_sales: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_seller: DataFrame
    dim_region: DataFrame
    dim_date: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Tables by name in publish order, cast to their fixed schemas."""
        out = {}
        for name, schema in STAR_SCHEMAS.items():
            df = getattr(self, name)
            out[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        return out

    def register(self, prefix: str = "") -> None:
        """Expose every table as a temporary view named after it."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)


def star_from_clean(clean: DataFrame) -> Star:
    """Build the five dimensions and the fact from clean sales."""
    return Star(
        fact_sales=fact_sales(clean),
        dim_customer=dim_customer(clean),
        dim_product=dim_product(clean),
        dim_seller=dim_seller(clean),
        dim_region=dim_region(clean),
        dim_date=dim_date(clean),
    )


def star_from_extract(raw: DataFrame, order=FILE_ORDER) -> Star:
    """Clean the raw extract and build the star from it."""
    return star_from_clean(clean_sales(raw, order))
