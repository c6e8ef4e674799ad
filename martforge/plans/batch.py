"""The daily batch and the jobs that write layer tables.

Order of the nightly run: quality gate on the landing tables, Bronze, Silver,
RAW, staging views, snapshots, analytics tables, tests of their keys. A failing step stops the run
before any later step writes. Every table lands under one warehouse folder
at a stable path, and every stamp and age uses one run time, so a second run
with the same run time rewrites the same tables with the same contents.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, types as T

from martforge.functions.values import nans_to_nulls
from martforge.operators.joins import frequent_keys
from martforge.plans import audits, marts, reports, schema_tests, silver, staging, suites
from martforge.plans.bronze import BRONZE_ENTITIES, load_summary, write_bronze
from martforge.plans.context import Pipeline, resolve_run_time
from martforge.phases import run_phase
from martforge.plans.raw import RAW_TABLES, load_raw_tables
from martforge.plans.snapshots import (CUSTOMER_CHECK_COLUMNS, PRODUCT_CHECK_COLUMNS,
                                       customer_snapshot_input, extend_snapshot,
                                       product_snapshot_input)
from martforge.sources import fx
from martforge.sources.csv import extract_summary, write_csv
from martforge.sources.landing import read_exported, read_landing
from martforge.sources.tables import observe_rows, read_table, write_counted, write_overwrite

log = logging.getLogger(__name__)

def landing_tables(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    names = [table for _entity, table in BRONZE_ENTITIES] + ["fx_rate_docs"]
    return {name: read_landing(spark, landing_dir, name) for name in names}


def exported_tables(spark: SparkSession, landing_dir: str) -> dict[str, DataFrame]:
    """The landing table of each Bronze entity with its values unchanged."""
    return {entity: read_exported(spark, landing_dir, table) for entity, table in BRONZE_ENTITIES}


def bronze_tables(spark: SparkSession, landing_dir: str, warehouse: str) -> DataFrame:
    """Write the four Bronze tables; one row per entity with rows written and cleaned names."""
    written = write_bronze(exported_tables(spark, landing_dir), f"{warehouse}/bronze")
    return load_summary(spark, written)


def silver_tables(spark: SparkSession, bronze_root: str, fx_rate_docs: DataFrame,
                  silver_root: str, as_of: datetime) -> dict[str, tuple[int, int]]:
    """Build the four Silver tables from Bronze and replace them.

    Returns, per entity, the rows before and after deduplication; both are
    counted during the write itself. The count after is exact; the count
    before is taken ahead of the shuffle, where a retried stage could add to
    it, so it serves the run log (``dedup_row_audit`` gives exact figures).
    """
    observed = {}
    for entity, _table, _key in silver.ENTITY_KEYS:
        observed[entity] = observe_rows(nans_to_nulls(read_table(spark, f"{bronze_root}/{entity}")))
    source = {entity: frame for entity, (frame, _obs) in observed.items()}
    built = {
        "orders": silver.silver_orders(source["orders"], fx_rate_docs, as_of),
        "returns": silver.silver_returns(source["returns"], as_of),
        "complaints": silver.silver_complaints(source["complaints"], as_of),
        "stores": silver.silver_stores(source["stores"], as_of),
    }
    after = run_phase({entity: (lambda df=df, entity=entity: write_counted(df, f"{silver_root}/{entity}"))
                       for entity, df in built.items()})
    counts = {}
    for entity, rows in after.items():
        before = int(observed[entity][1].get["rows"])
        counts[entity] = (before, rows)
        log.info("Silver %s: %d rows before deduplication, %d after", entity, before, rows)
    return counts


def rows_table(spark: SparkSession, rows: list[tuple[str, int]]) -> DataFrame:
    schema = T.StructType([T.StructField("table_name", T.StringType(), False),
                           T.StructField("rows", T.LongType(), False)])
    return spark.createDataFrame(rows, schema)


def run_nightly_batch(spark: SparkSession, landing_dir: str, warehouse: str,
                      as_of: datetime | None = None, enforce_gate: bool = True) -> DataFrame:
    """Run the whole batch; returns (table_name, rows) for every published table.

    With ``enforce_gate`` a failed suite raises ``QualityGateFailed`` naming
    every failed suite, after the gate report is recorded and before anything
    else is written. Without it the report is recorded and the batch goes on.
    """
    landing = landing_tables(spark, landing_dir)
    as_of = resolve_run_time(spark, landing["fx_rate_docs"], as_of)

    suites.run_gate(landing, f"{warehouse}/quality_report", enforce_gate)

    write_bronze(exported_tables(spark, landing_dir), f"{warehouse}/bronze")
    silver_tables(spark, f"{warehouse}/bronze", landing["fx_rate_docs"], f"{warehouse}/silver", as_of)
    load_raw_tables(spark, f"{warehouse}/silver", f"{warehouse}/raw")

    raw = {table: read_table(spark, f"{warehouse}/raw/{table}") for _e, table in RAW_TABLES}
    views = {
        "stg_orders": staging.stg_orders(raw["RAW_ORDERS"]),
        "stg_customers": staging.stg_customers(raw["RAW_ORDERS"]),
        "stg_products": staging.stg_products(raw["RAW_ORDERS"]),
        "stg_shipping": staging.stg_shipping(raw["RAW_ORDERS"]),
        "stg_order_returns": staging.stg_order_returns(raw["RAW_RETURNS"]),
        "stg_customer_complaints": staging.stg_customer_complaints(raw["RAW_COMPLAINTS"]),
        "stg_store_regions": staging.stg_store_regions(raw["RAW_STORE_REGIONS"]),
        "stg_exchange_rates": staging.stg_exchange_rates(raw["RAW_ORDERS"]),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    silver_orders = read_table(spark, f"{warehouse}/silver/orders")

    def snapshot(name: str, incoming: DataFrame, key: str, checks: list[str]) -> int:
        return extend_snapshot(spark, f"{warehouse}/snapshots/{name}", incoming, key, checks, as_of).count()

    counted = run_phase({
        **{name: (lambda name=name: spark.table(name).count()) for name in views},
        "customer_snapshot": lambda: snapshot("customer_snapshot", customer_snapshot_input(silver_orders),
                                              "customer_id", CUSTOMER_CHECK_COLUMNS),
        "product_snapshot": lambda: snapshot("product_snapshot", product_snapshot_input(silver_orders),
                                             "product_id", PRODUCT_CHECK_COLUMNS),
    })
    published: list[tuple[str, int]] = list(counted.items())

    stg = {name: spark.table(name) for name in views}
    tables = {
        "dim_customers": marts.dim_customers_one_pass(staging.customer_orders(raw["RAW_ORDERS"])),
        "dim_products": marts.dim_products(stg["stg_products"]),
        "dim_stores": marts.dim_stores(stg["stg_store_regions"], as_of),
        "dim_dates": marts.dim_dates(spark),
        "fct_returns": marts.fct_returns(stg["stg_order_returns"], stg["stg_orders"]),
        "fct_shipping_performance": marts.fct_shipping_performance(stg["stg_shipping"]),
    }
    written = run_phase({name: (lambda df=df, name=name: write_counted(df, f"{warehouse}/analytics/{name}"))
                         for name, df in tables.items()})
    # The order fact reads the published customer dimension instead of recomputing it.
    hot = [str(k) for k in frequent_keys(landing["order_lines"], "order_customer_id")]
    fct_orders = marts.fct_orders(stg["stg_orders"], read_table(spark, f"{warehouse}/analytics/dim_customers"), hot)
    written["fct_orders"] = write_counted(fct_orders, f"{warehouse}/analytics/fct_orders")
    order = ["dim_customers", "dim_products", "dim_stores", "dim_dates", "fct_orders", "fct_returns",
             "fct_shipping_performance"]
    published += [(name, written[name]) for name in order]

    tested = schema_tests.star_schema_tests({name: read_table(spark, f"{warehouse}/analytics/{name}") for name in order})
    write_overwrite(tested, f"{warehouse}/star_schema_tests")
    for row in spark.read.parquet(f"{warehouse}/star_schema_tests").where("NOT passed").collect():
        log.warning("%s.%s: %d of %d rows fail %s", row["table_name"], row["column"], row["failures"],
                    row["tested"], row["test"])
    return rows_table(spark, published)


def report_frames(run: Pipeline) -> dict[str, DataFrame]:
    """Every business report and data audit over one run's layers."""
    return {
        "daily_global_sales": reports.daily_global_sales(run.silver_orders),
        "region_monthly_performance": reports.region_monthly_performance(run.silver_orders),
        "canada_delivery_delays": reports.canada_delivery_delays(run.silver_orders),
        "weekly_return_rate": reports.weekly_return_rate(run.silver_returns, run.silver_orders),
        "revenue_rollup": reports.revenue_rollup(run.silver_orders),
        "top_customers_by_market": reports.top_customers_by_market(run.silver_orders),
        "shipping_mode_performance": reports.shipping_mode_performance(run.fct_shipping_performance),
        "refunds_by_reason": reports.refunds_by_reason(run.fct_returns),
        "complaint_resolution_rate": reports.complaint_resolution_rate(run.stg_customer_complaints),
        "price_tier_revenue": reports.price_tier_revenue(run.silver_orders),
        "customer_cohort_retention": reports.customer_cohort_retention(run.silver_orders),
        "repeat_purchase_gaps": reports.repeat_purchase_gaps(run.silver_orders),
        "rfm_scores": reports.rfm_scores(run.silver_orders, run.as_of),
        "store_count_by_region": reports.store_count_by_region(run.dim_stores),
        "currency_exposure_monthly": reports.currency_exposure_monthly(run.silver_orders),
        "approx_delay_quantiles": reports.approx_delay_quantiles(run.stg_shipping),
        "category_return_rate": reports.category_return_rate(run.silver_orders, run.silver_returns),
        "late_delivery_by_region": reports.late_delivery_by_region(run.silver_orders),
        "segment_revenue_monthly": reports.segment_revenue_monthly(run.silver_orders),
        "complaint_rate_by_late_orders": reports.complaint_rate_by_late_orders(run.silver_orders,
                                                                              run.silver_complaints),
        "orphan_returns": audits.orphan_returns(run.silver_returns, run.stg_orders),
        "complaining_customer_value": audits.complaining_customer_value(run.silver_complaints,
                                                                        run.silver_orders),
        "customer_key_conflicts": audits.customer_key_conflicts(run.stg_customers),
        "customer_address_changes": audits.customer_address_changes(run.silver_orders),
    }


def publish_reports(spark: SparkSession, landing_dir: str, warehouse: str,
                    as_of: datetime | None = None) -> DataFrame:
    """Write every report from the Silver and RAW tables a nightly batch published.

    The reports read the published layers, so the orders are deduplicated
    once per batch, not once per report; they are written concurrently under
    ``warehouse/reports``. Returns (table_name, rows) per report.
    """
    run = Pipeline(spark, landing_dir, as_of, warehouse=warehouse)
    frames = report_frames(run)
    rows = run_phase({name: (lambda df=df, name=name: write_counted(df, f"{warehouse}/reports/{name}"))
                      for name, df in frames.items()})
    return rows_table(spark, [(name, rows[name]) for name in frames])


def raw_load(spark: SparkSession, landing_dir: str, warehouse: str,
             as_of: datetime | None = None) -> DataFrame:
    """Build Bronze and Silver, then copy the four Silver tables into all-text RAW tables."""
    landing = landing_tables(spark, landing_dir)
    as_of = resolve_run_time(spark, landing["fx_rate_docs"], as_of)
    write_bronze(exported_tables(spark, landing_dir), f"{warehouse}/bronze")
    silver_tables(spark, f"{warehouse}/bronze", landing["fx_rate_docs"], f"{warehouse}/silver", as_of)
    return load_raw_tables(spark, f"{warehouse}/silver", f"{warehouse}/raw")


# Entity and landing table of each extract written as landing CSV.
EXTRACTS = (("returns", "order_returns"), ("complaints", "customer_complaints"),
            ("stores", "store_regions"))


def landing_extract(spark: SparkSession, landing_dir: str, target: str) -> DataFrame:
    """Write the returns, complaints and store sources as replaceable header CSV landing files.

    The three extracts are written concurrently. An empty extract writes
    nothing and keeps the previous files. Returns (entity, rows written).
    """
    sources = {entity: spark.read.parquet(f"{landing_dir.rstrip('/')}/{table}.parquet")
               for entity, table in EXTRACTS}
    counts = run_phase({entity: (lambda df=df, entity=entity: write_csv(df, f"{target}/{entity}"))
                        for entity, df in sources.items()})
    return extract_summary(spark, [(entity, counts[entity]) for entity, _table in EXTRACTS])


def fx_rates_ingest(spark: SparkSession, fx_rate_docs: DataFrame, target: str) -> DataFrame:
    """Store one filtered rate document per run day, replacing only the days written."""
    fx.write_daily_documents(fx.filtered_documents(fx_rate_docs), target)
    return read_daily_documents(spark, target)


def read_daily_documents(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("base", T.StringType(), True),
        T.StructField("date", T.StringType(), True),
        T.StructField("rates", T.MapType(T.StringType(), T.DoubleType(), True), True),
        T.StructField("run_date", T.DateType(), True),
    ])
    return spark.read.schema(schema).json(path).select("run_date", "base", "date", "rates")


