"""One batch run over a landing folder: every layer and model as a lazy DataFrame.

Attributes are built on first use and cached on the object, so a report that
needs ``stg_orders`` and ``dim_customers`` shares one plan for Silver orders;
Spark reuses the identical exchanges inside a single query.
"""

from __future__ import annotations

from datetime import datetime, time, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from martforge.operators.joins import frequent_keys
from martforge.plans import marts, silver, staging
from martforge.plans.bronze import bronze
from martforge.plans.raw import raw_copy
from martforge.sources.landing import read_landing
from martforge.sources.tables import read_table

AS_OF_CONF = "spark.martforge.asOf"

# The batch runs daily at this hour (UTC) on the day of the newest rate file.
NIGHTLY_RUN_HOUR = 6


def resolve_run_time(spark: SparkSession, fx_rate_docs: DataFrame,
                     as_of: datetime | None = None) -> datetime:
    """The run time of a batch: explicit, else ``spark.martforge.asOf``, else the schedule.

    The scheduled run time is 06:00 UTC on the run day of the newest rate
    document, since the rate ingest files one document per run day.
    """
    if as_of is not None:
        return as_of
    configured = spark.conf.get(AS_OF_CONF, None)
    if configured:
        return datetime.fromisoformat(configured)
    newest = fx_rate_docs.agg(F.max("run_date")).first()[0]
    if newest is None:
        return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    return datetime.combine(newest, time(NIGHTLY_RUN_HOUR))


class Pipeline:
    """Lazy layers and models of one batch run over the landing tables in ``landing_dir``.

    With ``warehouse``, the Silver and RAW layers are read from the tables a
    nightly batch published there instead of being rebuilt from the landing
    tables, so every model and report reads the deduplicated orders once
    written rather than deduplicating them again.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, as_of: datetime | None = None,
                 warehouse: str | None = None):
        self.spark = spark
        self.landing_dir = landing_dir
        self._as_of = as_of
        self.warehouse = warehouse

    def _published(self, layer: str, name: str) -> DataFrame | None:
        if self.warehouse is None:
            return None
        return read_table(self.spark, f"{self.warehouse}/{layer}/{name}")

    def landing(self, name: str) -> DataFrame:
        return read_landing(self.spark, self.landing_dir, name)

    @cached_property
    def as_of(self) -> datetime:
        return resolve_run_time(self.spark, self.fx_rate_docs, self._as_of)

    # Landing tables
    @cached_property
    def order_lines(self) -> DataFrame:
        return self.landing("order_lines")

    @cached_property
    def order_returns(self) -> DataFrame:
        return self.landing("order_returns")

    @cached_property
    def customer_complaints(self) -> DataFrame:
        return self.landing("customer_complaints")

    @cached_property
    def store_regions(self) -> DataFrame:
        return self.landing("store_regions")

    @cached_property
    def fx_rate_docs(self) -> DataFrame:
        return self.landing("fx_rate_docs")

    @cached_property
    def order_events(self) -> DataFrame:
        return self.landing("order_events")

    # Silver
    @cached_property
    def silver_orders(self) -> DataFrame:
        published = self._published("silver", "orders")
        if published is not None:
            return published
        return silver.silver_orders(bronze(self.order_lines), self.fx_rate_docs, self.as_of)

    @cached_property
    def silver_returns(self) -> DataFrame:
        published = self._published("silver", "returns")
        if published is not None:
            return published
        return silver.silver_returns(bronze(self.order_returns), self.as_of)

    @cached_property
    def silver_complaints(self) -> DataFrame:
        published = self._published("silver", "complaints")
        if published is not None:
            return published
        return silver.silver_complaints(bronze(self.customer_complaints), self.as_of)

    @cached_property
    def silver_stores(self) -> DataFrame:
        published = self._published("silver", "stores")
        if published is not None:
            return published
        return silver.silver_stores(bronze(self.store_regions), self.as_of)

    # RAW
    @cached_property
    def raw_orders(self) -> DataFrame:
        published = self._published("raw", "RAW_ORDERS")
        return published if published is not None else raw_copy(self.silver_orders)

    @cached_property
    def raw_returns(self) -> DataFrame:
        published = self._published("raw", "RAW_RETURNS")
        return published if published is not None else raw_copy(self.silver_returns)

    @cached_property
    def raw_complaints(self) -> DataFrame:
        published = self._published("raw", "RAW_COMPLAINTS")
        return published if published is not None else raw_copy(self.silver_complaints)

    @cached_property
    def raw_stores(self) -> DataFrame:
        published = self._published("raw", "RAW_STORE_REGIONS")
        return published if published is not None else raw_copy(self.silver_stores)

    # Staging
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw_orders)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw_orders)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw_orders)

    @cached_property
    def stg_shipping(self) -> DataFrame:
        return staging.stg_shipping(self.raw_orders)

    @cached_property
    def stg_order_returns(self) -> DataFrame:
        return staging.stg_order_returns(self.raw_returns)

    @cached_property
    def stg_customer_complaints(self) -> DataFrame:
        return staging.stg_customer_complaints(self.raw_complaints)

    @cached_property
    def stg_store_regions(self) -> DataFrame:
        return staging.stg_store_regions(self.raw_stores)

    @cached_property
    def stg_exchange_rates(self) -> DataFrame:
        return staging.stg_exchange_rates(self.raw_orders)

    # Analytics
    @cached_property
    def dim_customers(self) -> DataFrame:
        return marts.dim_customers_one_pass(staging.customer_orders(self.raw_orders))

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.stg_products)

    @cached_property
    def dim_stores(self) -> DataFrame:
        return marts.dim_stores(self.stg_store_regions, self.as_of)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return marts.dim_dates(self.spark)

    @cached_property
    def hot_customers(self) -> list[str]:
        """Customer ids that may hold a large share of the order lines (one narrow scan)."""
        return [str(k) for k in frequent_keys(self.order_lines, "order_customer_id")]

    @cached_property
    def fct_orders(self) -> DataFrame:
        return marts.fct_orders(self.stg_orders, self.dim_customers, self.hot_customers)

    @cached_property
    def fct_returns(self) -> DataFrame:
        return marts.fct_returns(self.stg_order_returns, self.stg_orders)

    @cached_property
    def fct_shipping_performance(self) -> DataFrame:
        return marts.fct_shipping_performance(self.stg_shipping)


