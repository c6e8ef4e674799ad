"""Ready-made jobs: each takes a session and a landing folder and returns a DataFrame.

These are what a scheduler or a notebook calls. Each builds the lazy layers
of one run (``Pipeline``) and returns the model or report it is named after;
jobs that write tables do so under ``martforge.session.storage_root``.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F

from martforge.phases import run_phase
from martforge.plans import (audits, batch, bronze, forecast, quarantine, reach, reports, risk_model, schema_tests,
                             silver, suites)
from martforge.plans.context import Pipeline
from martforge.session import new_run_dir, storage_root
from martforge.sources import fx
from martforge.sources.landing import read_exported
from martforge.sources.tables import write_counted, write_overwrite

log = logging.getLogger(__name__)


# Silver layer
def _write_silver(spark: SparkSession, landing_dir: str, entity: str) -> DataFrame:
    """Build one Silver table, replace its earlier version and return what was written."""
    path = f"{storage_root(spark)}/silver/{entity}"
    before = read_exported(spark, landing_dir, dict(bronze.BRONZE_ENTITIES)[entity]).count()
    after = write_counted(getattr(Pipeline(spark, landing_dir), f"silver_{entity}"), path)
    log.info("Silver %s: %d rows before deduplication, %d after", entity, before, after)
    return spark.read.parquet(path)


def silver_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write first line per order with parsed time, calendar parts, USD/GBP/EUR values and a stamp."""
    return _write_silver(spark, landing_dir, "orders")


def silver_returns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the first row per return id with the return's age in days and a stamp."""
    return _write_silver(spark, landing_dir, "returns")


def silver_complaints(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the first row per complaint id with a boolean resolved flag and a stamp."""
    return _write_silver(spark, landing_dir, "complaints")


def silver_stores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write the first row per store id with a parsed opening date and a stamp."""
    return _write_silver(spark, landing_dir, "stores")


# Staging models
def stg_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Silver orders renamed and typed for the warehouse: text keys, doubles, re-parsed order time."""
    return Pipeline(spark, landing_dir).stg_orders


def stg_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct customer rows of the Silver orders; a customer seen at two addresses has two rows."""
    return Pipeline(spark, landing_dir).stg_customers


def stg_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct product rows of the Silver orders with a typed price."""
    return Pipeline(spark, landing_dir).stg_products


def stg_shipping(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Shipping mode, status, real and scheduled days, delay and parsed times per order."""
    return Pipeline(spark, landing_dir).stg_shipping


def stg_order_returns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed returns: date, refund as a double and age in days."""
    return Pipeline(spark, landing_dir).stg_order_returns


def stg_customer_complaints(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed complaints with a resolved flag read from the Silver flag's text."""
    return Pipeline(spark, landing_dir).stg_customer_complaints


def stg_store_regions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed stores with the region trimmed and upper-cased."""
    return Pipeline(spark, landing_dir).stg_store_regions


def stg_exchange_rates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Applied exchange rates recovered as converted value over sales, distinct per run."""
    return Pipeline(spark, landing_dir).stg_exchange_rates


# Analytics models
def dim_customers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer dimension: distinct customer rows with order count, lifetime and mean value, first and last order."""
    return Pipeline(spark, landing_dir).dim_customers


def dim_products(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Product dimension: distinct product rows with a price tier."""
    return Pipeline(spark, landing_dir).dim_products


def dim_stores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store dimension with the calendar years each store has been open."""
    return Pipeline(spark, landing_dir).dim_stores


def fct_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Order fact with the customer's segment and lifetime value; hot customers are salted."""
    return Pipeline(spark, landing_dir).fct_orders


def fct_returns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return fact with the order's customer, value and place, and the refund percentage."""
    return Pipeline(spark, landing_dir).fct_returns


def fct_shipping_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Shipping fact with an on-time flag."""
    return Pipeline(spark, landing_dir).fct_shipping_performance


# Reports
def daily_global_sales(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders and USD value per order day."""
    return reports.daily_global_sales(Pipeline(spark, landing_dir).silver_orders)


def region_monthly_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue per region and month, change against the previous month and its rank."""
    return reports.region_monthly_performance(Pipeline(spark, landing_dir).silver_orders)


def canada_delivery_delays(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Weekly Canadian late share; only orders with a Canadian line are deduplicated."""
    run = Pipeline(spark, landing_dir)
    candidates = silver.orders_with_any_line(bronze.bronze(run.order_lines),
                                             F.col("order_country") == F.lit("Canada"))
    return reports.canada_delivery_delays(silver.silver_orders(candidates, run.fx_rate_docs, run.as_of))


def weekly_return_rate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Returns dated in a week over orders placed in that week."""
    run = Pipeline(spark, landing_dir)
    return reports.weekly_return_rate(run.silver_returns, run.silver_orders)


def revenue_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Revenue and orders by market, region and year with year and grand subtotals."""
    return reports.revenue_rollup(Pipeline(spark, landing_dir).silver_orders)


def top_customers_by_market(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The ten customers with the highest USD order value in each market."""
    return reports.top_customers_by_market(Pipeline(spark, landing_dir).silver_orders)


def shipping_mode_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """On-time, late and cancelled shares and mean delay per shipping mode."""
    return reports.shipping_mode_performance(Pipeline(spark, landing_dir).fct_shipping_performance)


def refunds_by_reason(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Returns, matched returns, refund total and mean refund share per reason."""
    return reports.refunds_by_reason(Pipeline(spark, landing_dir).fct_returns)


def complaint_resolution_rate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Complaints and resolution rate per complaint type and month."""
    return reports.complaint_resolution_rate(Pipeline(spark, landing_dir).stg_customer_complaints)


def price_tier_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders and USD revenue per price tier and product category."""
    return reports.price_tier_revenue(Pipeline(spark, landing_dir).silver_orders)


def customer_cohort_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly retention of first-order cohorts."""
    return reports.customer_cohort_retention(Pipeline(spark, landing_dir).silver_orders)


def repeat_purchase_gaps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per customer: orders, first and last order, mean and longest gap in days."""
    return reports.repeat_purchase_gaps(Pipeline(spark, landing_dir).silver_orders)


def rfm_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1 to 5."""
    run = Pipeline(spark, landing_dir)
    return reports.rfm_scores(run.silver_orders, run.as_of)


def store_count_by_region(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stores and mean years open per normalised region and opening year."""
    return reports.store_count_by_region(Pipeline(spark, landing_dir).dim_stores)


def currency_exposure_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly order value in USD, GBP and EUR as the Silver job converted it."""
    return reports.currency_exposure_monthly(Pipeline(spark, landing_dir).silver_orders)


def approx_distinct_customers_daily(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate distinct customers per order day over every landed line."""
    return reports.approx_distinct_customers_daily(Pipeline(spark, landing_dir).order_lines)


def approx_delay_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of shipping delay per mode."""
    return reports.approx_delay_quantiles(Pipeline(spark, landing_dir).stg_shipping)


# Audits
def dedup_row_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rows before and after keep-first deduplication per Silver entity."""
    run = Pipeline(spark, landing_dir)
    tables = {entity: (run.landing(table), key) for entity, table, key in silver.ENTITY_KEYS}
    return audits.dedup_row_audit(tables)


def orphan_returns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Returns that match no order, with the cause: missing, padded or unknown id."""
    run = Pipeline(spark, landing_dir)
    return audits.orphan_returns(run.silver_returns, run.stg_orders)


def complaining_customer_value(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Complaints, unresolved complaints, orders and USD value of complaining customers."""
    run = Pipeline(spark, landing_dir)
    return audits.complaining_customer_value(run.silver_complaints, run.silver_orders)


def customer_key_conflicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customer ids with several attribute rows and the attributes that differ."""
    return audits.customer_key_conflicts(Pipeline(spark, landing_dir).stg_customers)


def duplicate_export_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Groups of order lines the export repeated, equal in all columns but position."""
    return audits.duplicate_export_lines(read_exported(spark, landing_dir, "order_lines"))


def line_grain_revenue(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per order, first-line sales kept by Silver against sales over all distinct lines."""
    return audits.line_grain_revenue(Pipeline(spark, landing_dir).order_lines)


def customer_address_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every change of a customer's address between consecutive orders."""
    return audits.customer_address_changes(Pipeline(spark, landing_dir).silver_orders)


def fx_rate_fallback(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rates a run would apply on the run day and the days either side of it."""
    run = Pipeline(spark, landing_dir)
    return audits.fx_rate_fallback(run.fx_rate_docs, audits.neighbour_days(run.as_of.date()))


def fx_rate_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per readable rate document and tracked currency."""
    return fx.rate_history(Pipeline(spark, landing_dir).fx_rate_docs)


def column_name_map(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landing column with its cleaned Bronze name and change and collision flags."""
    run = Pipeline(spark, landing_dir)
    tables = {table: run.landing(table) for _entity, table in bronze.BRONZE_ENTITIES}
    return bronze.column_name_map(spark, tables)


# Quality suites
def _suite(spark: SparkSession, landing_dir: str, suite: str) -> DataFrame:
    """One suite's report over its landing table."""
    table, _rules = suites.SUITES[suite]
    return suites.suite_report(suite, Pipeline(spark, landing_dir).landing(table))


def suite_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quality checks of the landed order lines."""
    return _suite(spark, landing_dir, "orders")


def suite_returns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quality checks of the landed returns."""
    return _suite(spark, landing_dir, "returns")


def suite_complaints(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quality checks of the landed complaints."""
    return _suite(spark, landing_dir, "complaints")


def suite_stores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quality checks of the landed stores."""
    return _suite(spark, landing_dir, "stores")


def _landing_for_gate(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    """The landing tables the quality suites check, by table name."""
    run = Pipeline(spark, landing_dir)
    return {table: run.landing(table) for table, _rules in suites.SUITES.values()}


def quality_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The recorded report of the gate over the landing tables, one row per check, without raising."""
    return suites.run_gate(_landing_for_gate(spark, landing_dir), new_run_dir(spark, "quality_report"), enforcing=False)


def quality_gate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Record the gate's report; raise ``QualityGateFailed`` naming every failed suite."""
    return suites.run_gate(_landing_for_gate(spark, landing_dir), new_run_dir(spark, "quality_report"))


# Jobs that write tables under the session's storage folder
def bronze_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Land the four source tables as Bronze tables with cleaned column names."""
    return batch.bronze_tables(spark, landing_dir, new_run_dir(spark, "bronze_load"))


def raw_load(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Copy the four Silver tables into all-text RAW tables; rows per RAW table."""
    return batch.raw_load(spark, landing_dir, new_run_dir(spark, "raw_load"))


def landing_extract(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Extract returns, complaints and stores as header CSV landing files."""
    return batch.landing_extract(spark, landing_dir, new_run_dir(spark, "landing_extract"))


def fx_rates_ingest(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Keep one filtered rate document per run day, partitioned by run day."""
    run = Pipeline(spark, landing_dir)
    return batch.fx_rates_ingest(spark, run.fx_rate_docs, new_run_dir(spark, "fx_rates"))


def nightly_batch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The whole daily batch; raises when the quality gate fails."""
    return batch.run_nightly_batch(spark, landing_dir, new_run_dir(spark, "nightly_batch"))


def nightly_batch_report_only(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The whole daily batch with the quality gate recording its report without stopping."""
    return batch.run_nightly_batch(spark, landing_dir, new_run_dir(spark, "nightly_batch"),
                                   enforce_gate=False)


def late_delivery_risk_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Late-delivery probability for held-out orders from a model trained on the rest."""
    return risk_model.late_delivery_risk(Pipeline(spark, landing_dir).silver_orders,
                                         new_run_dir(spark, "risk_model"))


def category_return_rate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders, returned orders, return rate and refunds per product category."""
    run = Pipeline(spark, landing_dir)
    return reports.category_return_rate(run.silver_orders, run.silver_returns)


def late_delivery_by_region(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Late-delivery share and mean delay per order region and shipping mode."""
    return reports.late_delivery_by_region(Pipeline(spark, landing_dir).silver_orders)


def segment_revenue_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Orders and USD revenue per customer segment and month."""
    return reports.segment_revenue_monthly(Pipeline(spark, landing_dir).silver_orders)


def complaint_rate_by_late_orders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Customers, complaining customers and complaint rate by number of late orders."""
    run = Pipeline(spark, landing_dir)
    return reports.complaint_rate_by_late_orders(run.silver_orders, run.silver_complaints)


def products_bought_together(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance."""
    return reports.products_bought_together(Pipeline(spark, landing_dir).order_lines)


def currency_effect_monthly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Monthly sales per tracked currency at the order days' rates and at the run day's."""
    run = Pipeline(spark, landing_dir)
    return reports.currency_effect_monthly(run.silver_orders, run.fx_rate_docs, run.as_of.date())


def return_reason_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Returns whose reason changed from one export to the next."""
    return audits.return_reason_changes(read_exported(spark, landing_dir, "order_returns"))


def quarantine_landing_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Write clean and rejected landing rows apart; the rejected rows and the checks they fail."""
    return quarantine.split_landing(spark, landing_dir, new_run_dir(spark, "landing_split"))


def star_schema_tests(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Missing keys, repeated keys and dangling references of the star schema.

    Builds and stores the tested columns of every table first, as several tests read each.
    """
    run, root = Pipeline(spark, landing_dir), new_run_dir(spark, "star_schema")
    run_phase({name: (lambda frame=getattr(run, name).select(*schema_tests.tested_columns(name)), name=name:
                      write_overwrite(frame, f"{root}/{name}")) for name in schema_tests.KEYS})
    return schema_tests.star_schema_tests({name: spark.read.parquet(f"{root}/{name}") for name in schema_tests.KEYS})


# The eight weeks that stock is planned for.
FORECAST_FROM = date(2023, 11, 6)
FORECAST_WEEKS = 8


def demand_forecast(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Forecast and actual weekly units per product category."""
    return forecast.demand_forecast(Pipeline(spark, landing_dir).order_lines, FORECAST_FROM, FORECAST_WEEKS)


def customers_in_any_period(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store a customer sketch per order day, and estimate from them how many customers each span of months had."""
    path = new_run_dir(spark, "customer_sketches")
    write_overwrite(reach.daily_customer_sketches(Pipeline(spark, landing_dir).order_lines), path)
    return reach.customers_by_months(spark.read.parquet(path))
