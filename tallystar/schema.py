"""Column lists, types and constraints shared by the sales jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 columns every sales extract must carry, in their documented order.
REQUIRED_COLUMNS = [
    "sale_id", "sale_date", "customer_id", "customer_name", "customer_segment",
    "city", "state", "region", "region_id", "product_id", "product_name",
    "category", "subcategory", "unit_price", "quantity", "discount_pct",
    "unit_cost", "seller_id", "seller_name", "seller_team", "channel",
    "order_status",
]

# Columns that define file order for the extract table: delivery time, file, line.
FILE_ORDER = ["ingested_at", "extract_file", "line_no"]

# Text columns whose outer white space is removed during cleaning (sale_id is kept as is).
TRIMMED_COLUMNS = [
    "customer_name", "customer_segment", "city", "state", "region",
    "product_name", "category", "subcategory", "seller_name", "seller_team",
    "channel", "order_status",
]

KEY_COLUMNS = ["sale_id", "customer_id", "product_id", "seller_id"]
INTEGER_COLUMNS = ["customer_id", "product_id", "seller_id", "region_id", "quantity"]
DECIMAL_COLUMNS = ["unit_price", "unit_cost", "discount_pct"]

# Status words after trimming and lower-casing.
CANCELLED_STATUS = "cancelado"
RETURNED_STATUS = "devolvido"

UNKNOWN = "Unknown"

DIM_REGION = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("state", T.StringType()),
])
DIM_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
])
DIM_PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
])
DIM_SELLER = T.StructType([
    T.StructField("seller_id", T.LongType()),
    T.StructField("seller_name", T.StringType()),
    T.StructField("seller_team", T.StringType()),
])
DIM_DATE = T.StructType([
    T.StructField("date_id", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("year", T.ShortType()),
    T.StructField("quarter", T.StringType()),
    T.StructField("month_number", T.ShortType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("year_month", T.StringType()),
    T.StructField("day", T.ShortType()),
    T.StructField("weekday_number", T.ShortType()),
    T.StructField("weekday_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
])
FACT_SALES = T.StructType([
    T.StructField("sale_id", T.StringType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("net_quantity", T.IntegerType()),
    T.StructField("discount_pct", T.DecimalType(8, 4)),
    T.StructField("gross_revenue", T.DecimalType(14, 2)),
    T.StructField("discount_amount", T.DecimalType(14, 2)),
    T.StructField("net_revenue", T.DecimalType(14, 2)),
    T.StructField("unit_cost", T.DecimalType(12, 2)),
    T.StructField("total_cost", T.DecimalType(14, 2)),
    T.StructField("gross_profit", T.DecimalType(14, 2)),
    T.StructField("margin_pct", T.DecimalType(8, 2)),
])

# Star tables in publish order, with their fixed schemas.
STAR_SCHEMAS = {
    "dim_region": DIM_REGION,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_seller": DIM_SELLER,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
}

# Maximum text length (characters) per star column, from the table contract.
TEXT_LIMITS = {
    "fact_sales": {"sale_id": 20, "channel": 30, "order_status": 20},
    "dim_region": {"region": 30, "state": 2},
    "dim_customer": {"customer_name": 100, "segment": 30, "city": 80, "state": 2},
    "dim_product": {"product_name": 120, "category": 60, "subcategory": 60},
    "dim_seller": {"seller_name": 100, "seller_team": 30},
    "dim_date": {"quarter": 2, "month_name": 20, "year_month": 7, "weekday_name": 20},
}

# Dimension tables keyed by the fact column that references them.
FOREIGN_KEYS = [
    ("customer_id", "dim_customer"),
    ("product_id", "dim_product"),
    ("seller_id", "dim_seller"),
    ("region_id", "dim_region"),
    ("date_id", "dim_date"),
]
