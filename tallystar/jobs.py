"""Runnable jobs: each takes a session and the folder holding the source
tables (``sale_extract``, ``extract_text``, ``slice_requests`` as Parquet)
and returns the job's result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.calendar import date_spine as calendar_days
from tallystar.plans import (
    cleaning, extract_audit, history, measures, periods, pipeline, quality, queries, reports, requests, star, steps, trailing, views,
)
from tallystar.session import checkpoint_root, fresh_folder
from tallystar.sources import csv_text
from tallystar.sources.extract import read_csv_folder, read_extract, read_table
from tallystar.sources.star_store import StarStore
from tallystar.streaming.changes import DimensionFeed
from tallystar.streaming.incremental import IncrementalStar, store_deliveries

#: Text columns of the extract that the sales fact doesn't have.
DIMENSION_TEXTS = ["customer_name", "customer_segment", "city", "state", "region", "product_name", "category", "subcategory", "seller_name", "seller_team"]


def _star(spark: SparkSession, source_dir: str) -> star.Star:
    return star.star_from_extract(read_extract(spark, source_dir))


def _clean_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean sales written to a new shared folder, for jobs that read them several times."""
    folder = fresh_folder(spark, "clean-sales")
    cleaning.clean_sales(read_extract(spark, source_dir), whole=True).drop(*cleaning.DERIVED_COLUMNS).write.parquet(folder)
    return cleaning.with_money(spark.read.parquet(folder))


def _fact_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact over clean sales that are written once, without the names that only dimensions have.

    Names are blanked before the first copies are found, as packed rows keep all their columns.
    """
    folder = fresh_folder(spark, "fact-columns")
    raw = read_extract(spark, source_dir).withColumns({c: F.lit(None).cast("string") for c in DIMENSION_TEXTS})
    cleaning.clean_sales(raw, whole=True).drop(*cleaning.DERIVED_COLUMNS, *DIMENSION_TEXTS).write.parquet(folder)
    return star.fact_sales(cleaning.with_money(spark.read.parquet(folder)))


def _star_once(spark: SparkSession, source_dir: str) -> star.Star:
    """The star over clean sales that are written once, for jobs that read several of its tables."""
    return star.star_from_clean(_clean_once(spark, source_dir))


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, typed transactions with exact signed money columns."""
    return cleaning.clean_sales(read_extract(spark, source_dir))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact, one row per valid transaction."""
    return _star(spark, source_dir).tables()["fact_sales"]


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with voted attributes."""
    return _star(spark, source_dir).tables()["dim_customer"]


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with voted attributes."""
    return _star(spark, source_dir).tables()["dim_product"]


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension with voted attributes."""
    return _star(spark, source_dir).tables()["dim_seller"]


def dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region dimension keyed by the sale's region id."""
    return _star(spark, source_dir).tables()["dim_region"]


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar from the first to the last clean sale date."""
    return _star(spark, source_dir).tables()["dim_date"]


def vw_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals over the star."""
    return views.vw_sales_monthly(_star(spark, source_dir))


def vw_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals by region name and state."""
    return views.vw_sales_by_region(_star(spark, source_dir))


def vw_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals and mean discount by category and subcategory."""
    return views.vw_sales_by_category(_star(spark, source_dir))


def vw_customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime value per customer."""
    return views.vw_customer_metrics(_star(spark, source_dir))


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """One global row of headline figures."""
    return queries.executive_kpis(_star(spark, source_dir))


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly view in date order."""
    return queries.monthly_trend(_star(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten best products by revenue, merged by name and category."""
    return queries.top_products(_star(spark, source_dir))


def seller_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers by revenue, grouped by name and team."""
    return queries.seller_ranking(_star(spark, source_dir))


def yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per year and growth against the previous year with sales."""
    return queries.yearly_growth(_star(spark, source_dir))


def channel_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, profit and margin per channel."""
    return queries.channel_performance(_star(spark, source_dir))


def revenue_ytd_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date revenue at each calendar month."""
    return periods.revenue_ytd_monthly(_star(spark, source_dir))


def revenue_yoy_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue against the same month a year earlier."""
    return periods.revenue_yoy_monthly(_star(spark, source_dir))


def revenue_mom_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue against the previous calendar month."""
    return periods.revenue_mom_monthly(_star(spark, source_dir))


def profit_margin_yoy_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly profit and margin against a year earlier."""
    return periods.profit_margin_yoy_monthly(_star(spark, source_dir))


def transactions_yoy_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly transactions against a year earlier."""
    return periods.transactions_yoy_monthly(_star(spark, source_dir))


def revenue_yoy_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue against the same day a year earlier."""
    return periods.revenue_yoy_daily(_star(spark, source_dir))


def yoy_by_region_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly revenue per region against a year earlier."""
    return periods.yoy_by_region_quarter(_star_once(spark, source_dir))


def yoy_kpi_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card labels of the monthly year-over-year changes."""
    return periods.yoy_kpi_labels(_star(spark, source_dir))


def overview_kpi_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly headline cards with year-over-year values and labels."""
    return periods.overview_kpi_cards(_star(spark, source_dir))


def core_measures_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eleven base measures per month and category."""
    return reports.core_measures_monthly(_star(spark, source_dir))


def overview_breakdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline KPIs by month, product, category, region and seller."""
    return reports.overview_breakdowns(_star_once(spark, source_dir))


def sales_breakdowns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and profit by region, state, category, channel and month."""
    return reports.sales_breakdowns(_star_once(spark, source_dir))


def customer_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline KPIs by customer, segment, product and month."""
    return reports.customer_product_performance(_star_once(spark, source_dir))


def discount_vs_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and transactions per discount rate."""
    return reports.discount_vs_revenue(_star(spark, source_dir))


def price_vs_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean unit price against profit per product."""
    return reports.price_vs_profit(_star(spark, source_dir))


def sales_cube_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region > category > year totals with subtotals."""
    return reports.sales_cube_rollup(_star_once(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five products by revenue in each category."""
    return reports.top_products_per_category(_star(spark, source_dir))


def seller_rank_within_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller revenue, team share and rank in team."""
    return reports.seller_rank_within_team(_star(spark, source_dir))


def return_rate_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned against sold units per product."""
    return reports.return_rate_by_product(_star(spark, source_dir))


def customer_cohort_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by first-purchase cohort and months since."""
    return reports.customer_cohort_revenue(_star(spark, source_dir))


def new_vs_returning_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """New against returning customers per month."""
    return reports.new_vs_returning_monthly(_star(spark, source_dir))


def product_revenue_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with cumulative revenue and share."""
    return reports.product_revenue_pareto(_star(spark, source_dir))


def weekday_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and transactions per weekday, per calendar day."""
    return reports.weekday_sales_profile(_star(spark, source_dir))


def approx_active_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct customers per month."""
    return reports.approx_active_customers_monthly(_star(spark, source_dir))


def approx_ticket_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of row revenue per category."""
    return reports.approx_ticket_quantiles_by_category(_star(spark, source_dir))


def discount_units_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """OLS of quantity on discount per subcategory."""
    return reports.discount_units_regression(_star(spark, source_dir))


def dedup_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """First row per sale id in file order, with its copies."""
    return extract_audit.dedup_keep_first(read_extract(spark, source_dir))


def status_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every status spelling, its treatment and row counts."""
    return extract_audit.status_vocabulary(read_extract(spark, source_dir))


def duplicate_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale ids whose copies disagree."""
    return extract_audit.duplicate_conflicts(read_extract(spark, source_dir))


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late rows per delivered file."""
    return extract_audit.late_arrivals_report(read_extract(spark, source_dir))


def extract_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every extract text column."""
    return extract_audit.extract_profile(read_extract(spark, source_dir))


def cancellation_rate_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled share of kept orders per channel."""
    return extract_audit.cancellation_rate_by_channel(read_extract(spark, source_dir))


def check_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows with a null key, per key column."""
    return quality.check_null_keys(read_extract(spark, source_dir))


def check_type_coercions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept rows whose text does not convert, per column."""
    return quality.check_type_coercions(read_extract(spark, source_dir))


def extract_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract rows followed through dedup, cancel filter and fact, per month."""
    raw = read_extract(spark, source_dir)
    return extract_audit.extract_reconciliation(raw, star.star_from_extract(raw).fact_sales)


def dimension_vote_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entities whose attribute votes disagree, with winner and margin."""
    return extract_audit.dimension_vote_conflicts(_clean_once(spark, source_dir))


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension keys that occur more than once."""
    return quality.check_unique_keys(_star_once(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows without a dimension row, per key."""
    return quality.check_foreign_keys(_star_once(spark, source_dir))


def check_table_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constraint violations of the six star tables."""
    return quality.check_table_contract(_star_once(spark, source_dir).tables())


def _store(spark: SparkSession, purpose: str) -> StarStore:
    """Versioned table store below the shared checkpoint folder."""
    return StarStore(spark, os.path.join(checkpoint_root(spark), "tallystar", purpose))


def read_extract_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of the raw CSV extract files, by header name, with null tokens as null."""
    return csv_text.parse_extract_text(read_table(spark, source_dir, "extract_text"))


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required columns missing from each CSV file's header."""
    lines = read_table(spark, source_dir, "extract_text")
    return csv_text.missing_columns(csv_text.headers(csv_text.records(lines)))


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate, clean, model, check and publish the star; per-stage row counts."""
    return pipeline.build_star_schema(spark, read_extract(spark, source_dir), _store(spark, "star"))


def build_star_from_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full rebuild from raw CSV text files; per-stage row counts."""
    lines = read_table(spark, source_dir, "extract_text")
    return pipeline.build_star_from_csv(spark, lines, _store(spark, "star_from_csv"))


def publish_star_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the six typed star tables; row count per table."""
    return pipeline.publish_star_tables(spark, read_extract(spark, source_dir), _store(spark, "published_star"))


def export_star_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the six star tables as headed CSV folders; data lines per table."""
    return pipeline.export_star_csv(spark, _star_once(spark, source_dir), _store(spark, "star_csv"))


def load_star_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the star to CSV, load it back by position into typed tables, count violations."""
    csv_store = _store(spark, "star_csv")
    pipeline.export_star_csv(spark, _star_once(spark, source_dir), csv_store)
    return pipeline.load_star_csv(spark, csv_store.root, _store(spark, "loaded_star"))


def register_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star, register the four views over it, and count each view's rows."""
    store = _store(spark, "published_star")
    pipeline.publish_star_tables(spark, read_extract(spark, source_dir), store)
    published = pipeline.stored_star(store)
    names = views.register_views(published)
    counts = [(n, spark.sql(f"SELECT COUNT(*) AS n FROM {n}").first().n) for n in names]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing raw rows with their reason, written beside the fact of passing kept rows."""
    return pipeline.quarantine_run(spark, read_extract(spark, source_dir), _store(spark, "quarantine"))


def incremental_star_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the extract file by file in delivery order; the resulting fact."""

    inc = IncrementalStar(spark, fresh_folder(spark, "incremental-star"))
    inc.refresh_all(store_deliveries(read_table(spark, source_dir, "sale_extract"), fresh_folder(spark, "deliveries")), max_files=32)
    return inc.fact()


def validate_slice_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report requests with unknown names, bad grains, absent filter values or repeats."""

    return requests.validate_slice_requests(read_table(spark, source_dir, "slice_requests"), _star_once(spark, source_dir))


def slice_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base measures of every report request by its groups, filters and period grain."""

    return requests.slice_measures(read_table(spark, source_dir, "slice_requests"), _star_once(spark, source_dir))


def slice_measures_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date, year-over-year and month-over-month measures of every report request, with card labels."""

    return requests.slice_measures_time(read_table(spark, source_dir, "slice_requests"), _star_once(spark, source_dir))


# ---- single steps of the cleaning ---------------------------------------------

def parse_sale_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale date text and parsed date of each kept row."""
    return steps.parse_sale_date(read_extract(spark, source_dir))


def coerce_integers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids and quantity of each kept row as integers."""
    return steps.coerce_integers(read_extract(spark, source_dir))


def coerce_numerics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price, cost and discount of each kept row as decimals."""
    return steps.coerce_numerics(read_extract(spark, source_dir))


def trim_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve trimmed text columns of each kept row."""
    return steps.trim_text(read_extract(spark, source_dir))


def normalize_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upper-cased state of each kept row."""
    return steps.normalize_state(read_extract(spark, source_dir))


def normalize_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title-cased region of each kept row."""
    return steps.normalize_region(read_extract(spark, source_dir))


def fill_missing_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment of each kept row with missing values as Unknown."""
    return steps.fill_missing_segment(read_extract(spark, source_dir))


def drop_cancelled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept rows that survive the cancel filter."""
    return steps.drop_cancelled(read_extract(spark, source_dir))


def movement_sign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sign of each clean sale: -1 for returns."""
    return steps.derived_column(read_extract(spark, source_dir), "movement_sign")


def net_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed units of each clean sale."""
    return steps.derived_column(read_extract(spark, source_dir), "net_quantity")


def gross_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed revenue before discount of each clean sale."""
    return steps.derived_column(read_extract(spark, source_dir), "gross_revenue")


def discount_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed discount of each clean sale."""
    return steps.derived_column(read_extract(spark, source_dir), "discount_amount")


def net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue after discount of each clean sale."""
    return steps.derived_column(read_extract(spark, source_dir), "net_revenue")


def total_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed cost of each clean sale."""
    return steps.derived_column(read_extract(spark, source_dir), "total_cost")


def gross_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue less cost of each clean sale."""
    return steps.derived_column(read_extract(spark, source_dir), "gross_profit")


def row_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit over net revenue of each clean sale."""
    return steps.derived_column(read_extract(spark, source_dir), "row_margin")


def date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """yyyyMMdd key of each clean sale."""
    return steps.derived_column(read_extract(spark, source_dir), "date_id")


def modal_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winning value and its votes per dimension, entity and attribute."""
    return extract_audit.modal_values(_clean_once(spark, source_dir))


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the first to the last clean sale date."""
    return calendar_days(cleaning.clean_sales(read_extract(spark, source_dir)), "sale_date")


def revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue measure per calendar month with sales."""
    return measures.measure_by_month(_star(spark, source_dir), "revenue")


def gross_revenue_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gross revenue total measure per calendar month with sales."""
    return measures.measure_by_month(_star(spark, source_dir), "gross_revenue_total")


def gross_profit_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gross profit total measure per calendar month with sales."""
    return measures.measure_by_month(_star(spark, source_dir), "gross_profit_total")


def cost_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cost total measure per calendar month with sales."""
    return measures.measure_by_month(_star(spark, source_dir), "cost_total")


def units_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The units sold measure per calendar month with sales."""
    return measures.measure_by_month(_star(spark, source_dir), "units_sold")


def transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transactions measure per calendar month with sales."""
    return measures.measure_by_month(_star(spark, source_dir), "transactions")


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The active customers measure per calendar month with sales."""
    return measures.measure_by_month(_star(spark, source_dir), "active_customers")


def avg_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """The avg ticket measure per calendar month with sales."""
    return measures.measure_by_month(_star(spark, source_dir), "avg_ticket")


def margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """The margin measure per calendar month with sales."""
    return measures.measure_by_month(_star(spark, source_dir), "margin")


def avg_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    """The avg discount measure per calendar month with sales."""
    return measures.measure_by_month(_star(spark, source_dir), "avg_discount")


def revenue_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue per customer measure per calendar month with sales."""
    return measures.measure_by_month(_star(spark, source_dir), "revenue_per_customer")


def revenue_ytd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue ytd per calendar month where it has a value."""
    df = periods.revenue_ytd_monthly(_star(spark, source_dir))
    return df.select("year_month", "revenue_ytd").where(df["revenue_ytd"].isNotNull())


def revenue_prior_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue prior year per calendar month where it has a value."""
    df = periods.revenue_yoy_monthly(_star(spark, source_dir))
    return df.select("year_month", "revenue_prior_year").where(df["revenue_prior_year"].isNotNull())


def revenue_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue yoy per calendar month where it has a value."""
    df = periods.revenue_yoy_monthly(_star(spark, source_dir))
    return df.select("year_month", "revenue_yoy").where(df["revenue_yoy"].isNotNull())


def revenue_prior_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue prior month per calendar month where it has a value."""
    df = periods.revenue_mom_monthly(_star(spark, source_dir))
    return df.select("year_month", "revenue_prior_month").where(df["revenue_prior_month"].isNotNull())


def revenue_mom(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue mom per calendar month where it has a value."""
    df = periods.revenue_mom_monthly(_star(spark, source_dir))
    return df.select("year_month", "revenue_mom").where(df["revenue_mom"].isNotNull())


def profit_prior_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit prior year per calendar month where it has a value."""
    df = periods.profit_margin_yoy_monthly(_star(spark, source_dir))
    return df.select("year_month", "profit_prior_year").where(df["profit_prior_year"].isNotNull())


def profit_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit yoy per calendar month where it has a value."""
    df = periods.profit_margin_yoy_monthly(_star(spark, source_dir))
    return df.select("year_month", "profit_yoy").where(df["profit_yoy"].isNotNull())


def margin_prior_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin prior year per calendar month where it has a value."""
    df = periods.profit_margin_yoy_monthly(_star(spark, source_dir))
    return df.select("year_month", "margin_prior_year").where(df["margin_prior_year"].isNotNull())


def margin_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin yoy per calendar month where it has a value."""
    df = periods.profit_margin_yoy_monthly(_star(spark, source_dir))
    return df.select("year_month", "margin_yoy").where(df["margin_yoy"].isNotNull())


def transactions_prior_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions prior year per calendar month where it has a value."""
    df = periods.transactions_yoy_monthly(_star(spark, source_dir))
    return df.select("year_month", "transactions_prior_year").where(df["transactions_prior_year"].isNotNull())


def transactions_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions yoy per calendar month where it has a value."""
    df = periods.transactions_yoy_monthly(_star(spark, source_dir))
    return df.select("year_month", "transactions_yoy").where(df["transactions_yoy"].isNotNull())


def revenue_yoy_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue yoy label per calendar month where it has a value."""
    df = periods.yoy_kpi_labels(_star(spark, source_dir))
    return df.select("year_month", "revenue_yoy_label").where(df["revenue_yoy_label"].isNotNull())


def profit_yoy_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profit yoy label per calendar month where it has a value."""
    df = periods.yoy_kpi_labels(_star(spark, source_dir))
    return df.select("year_month", "profit_yoy_label").where(df["profit_yoy_label"].isNotNull())


def margin_yoy_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Margin yoy label per calendar month where it has a value."""
    df = periods.yoy_kpi_labels(_star(spark, source_dir))
    return df.select("year_month", "margin_yoy_label").where(df["margin_yoy_label"].isNotNull())


def transactions_yoy_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions yoy label per calendar month where it has a value."""
    df = periods.yoy_kpi_labels(_star(spark, source_dir))
    return df.select("year_month", "transactions_yoy_label").where(df["transactions_yoy_label"].isNotNull())


def read_raw_csv(spark: SparkSession, csv_folder: str) -> DataFrame:
    """Records of every CSV extract file in a folder, by header name, null tokens as null."""
    return read_csv_folder(spark, csv_folder)


def load_typed_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the star to CSV and load it back into typed tables; row count per loaded table."""
    csv_store = _store(spark, "star_csv")
    pipeline.export_star_csv(spark, _star_once(spark, source_dir), csv_store)
    loaded = pipeline.read_star_csv(spark, csv_store.root)
    store = _store(spark, "loaded_star")
    run = store.new_run()
    store.write(run, loaded)
    store.publish(run, list(loaded))
    counts = [(n, store.read(n, run=run).count()) for n in loaded]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def load_star_constrained(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the exported star into an empty store that refuses tables with broken rows; counts per table."""
    csv_store = StarStore(spark, fresh_folder(spark, "star-csv"))
    pipeline.export_star_csv(spark, _star_once(spark, source_dir), csv_store)
    return pipeline.load_constrained(spark, pipeline.read_star_csv(spark, csv_store.root), StarStore(spark, fresh_folder(spark, "stored-star")))


def match_returns_to_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each return with the purchase it most likely reverses."""
    return reports.match_returns_to_sales(_fact_once(spark, source_dir))


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each year's revenue change per category by volume, price, new and lost products."""
    return history.revenue_change_drivers(_star_once(spark, source_dir))


def seller_team_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each seller's teams with validity dates and the sales of each period."""
    return history.seller_team_history(clean_sales(spark, source_dir))


def latest_version_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales by first versions beside those by each sale's last valid version."""
    return history.latest_version_restatement(read_extract(spark, source_dir))


def stored_star_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six standard reports, answered from star tables that are stored once."""
    store = StarStore(spark, fresh_folder(spark, "stored-star"))
    pipeline.publish_star_tables(spark, read_extract(spark, source_dir), store)
    return queries.standard_reports(pipeline.stored_star(store))


def trailing_year_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures and retained customers of the twelve months ending each day."""
    return trailing.trailing_year_kpis(_star(spark, source_dir).fact_sales)


def revenue_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's sales as reports at later month-ends knew them."""
    return trailing.revenue_as_known(read_extract(spark, source_dir))


def dimension_changes_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dimension rows that each delivered file adds or changes, while the star is kept current."""
    feed = DimensionFeed(spark, fresh_folder(spark, "dimension-feed"))
    feed.refresh_all(store_deliveries(read_table(spark, source_dir, "sale_extract"), fresh_folder(spark, "deliveries")), max_files=128)
    return feed.changes()
