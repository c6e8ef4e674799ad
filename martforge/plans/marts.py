"""Analytics models: the star schema published from the staging models."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martforge.functions.dates import calendar_attributes, calendar_years_between
from martforge.functions.flags import is_on_time, price_tier
from martforge.functions.values import refund_rate_pct
from martforge.operators.joins import left_join_outside_nulls, salted_left_join
from martforge.plans.staging import CUSTOMER_COLUMNS, PRODUCT_COLUMNS

# The calendar the date dimension covers by default: ten years of days.
CALENDAR_START = date(2015, 1, 1)
CALENDAR_DAYS = 3650


def customer_stats(stg_orders: DataFrame) -> DataFrame:
    """Per customer id: order count, lifetime and mean USD value, first and last order.

    A plain grouped aggregate: partial aggregation on each input partition
    folds a shared account's many orders into one row per task before the
    shuffle, so the hot customer costs no more than any other.
    """
    return stg_orders.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("order_value_usd").alias("lifetime_value_usd"),
        F.avg("order_value_usd").alias("avg_order_value_usd"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))


def dim_customers(stg_customers: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Each distinct customer row with its statistics; a NULL id matches no order."""
    stats = customer_stats(stg_orders)
    joined = stg_customers.join(stats, "customer_id", "left")
    return joined.select(
        *CUSTOMER_COLUMNS,
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
        "lifetime_value_usd", "avg_order_value_usd", "first_order_date", "last_order_date")


def dim_customers_one_pass(customer_orders: DataFrame) -> DataFrame:
    """``dim_customers`` from one frame of orders with their nine customer columns.

    Orders are first aggregated per distinct customer row (partial
    aggregation folds a shared account's orders map-side), then each customer
    id's few rows are added up with a window, so the orders are read and
    shuffled once. A NULL customer id matches no order: its rows get 0 orders
    and NULL statistics, as in the two-input form.
    """
    per_row = customer_orders.groupBy(*CUSTOMER_COLUMNS).agg(
        F.count("order_id").alias("__orders"),
        F.sum("order_value_usd").alias("__sum"),
        F.count("order_value_usd").alias("__valued"),
        F.min("order_date").alias("__first"),
        F.max("order_date").alias("__last"))
    customer = Window.partitionBy("customer_id")
    has_id = F.col("customer_id").isNotNull()
    total_valued = F.sum("__valued").over(customer)
    lifetime = F.sum("__sum").over(customer)
    return per_row.select(
        *CUSTOMER_COLUMNS,
        F.when(has_id, F.sum("__orders").over(customer)).otherwise(F.lit(0)).cast("long").alias("total_orders"),
        F.when(has_id, lifetime).alias("lifetime_value_usd"),
        F.when(has_id & (total_valued > 0), lifetime / total_valued).alias("avg_order_value_usd"),
        F.when(has_id, F.min("__first").over(customer)).alias("first_order_date"),
        F.when(has_id, F.max("__last").over(customer)).alias("last_order_date"))


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Each distinct product row plus its price tier."""
    return stg_products.select(*PRODUCT_COLUMNS, price_tier(F.col("product_price")).alias("price_tier"))


def dim_stores(stg_store_regions: DataFrame, as_of: datetime) -> DataFrame:
    """Each store with the calendar years it has been open at the run time."""
    return stg_store_regions.select(
        "store_id", "store_name", "city", "country", "region", "manager_name", "open_date",
        calendar_years_between(F.col("open_date"), as_of).alias("years_open"))


def dim_dates(spark: SparkSession, start: date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day from ``start`` for ``days`` days with calendar attributes."""
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(days).select(day.alias("date_id"))
    attrs = calendar_attributes(F.col("date_id"))
    return base.select("date_id", *[expr.alias(name) for name, expr in attrs.items()])


FCT_ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_region", "order_country", "order_city",
    "market", "sales", "order_quantity", "discount", "profit", "order_value_usd",
    "order_value_gbp", "order_value_eur", "order_date", "order_month", "order_quarter",
    "order_year", "is_weekend", "delivery_status", "late_delivery_risk", "shipping_mode",
)


def fct_orders(stg_orders: DataFrame, dim_customers_df: DataFrame,
               hot_customers: list[str] | None = None) -> DataFrame:
    """Each order with its customer's segment and lifetime value.

    An order whose customer has two dimension rows appears twice. Customers
    in ``hot_customers`` (such as a shared account placing a large share of
    the orders) are split across several tasks by salting; the rest joins
    normally, broadcast by adaptive execution when the dimension is small.
    Orders without a customer id skip the join instead of piling into one
    partition.
    """
    customers = dim_customers_df.select(F.col("customer_id").alias("__cid"), "customer_segment",
                                        "lifetime_value_usd")
    joined = salted_left_join(stg_orders, customers, "customer_id", "__cid", hot_customers or [],
                              F.xxhash64(F.col("order_id")))
    return joined.select(*FCT_ORDER_COLUMNS, "customer_segment", "lifetime_value_usd")


def orders_with_customer_at_order_time(stg_orders: DataFrame, customer_snapshot: DataFrame,
                                       hot_customers: list[str] | None = None) -> DataFrame:
    """Each order with the customer version that was valid at its time, from the type 2 history.

    A version holds from ``valid_from`` up to, but not including, ``valid_to``,
    so an order always meets one version at most, also at the instant of a
    change. A customer's first version also covers the time before it, since
    histories start later than orders. Orders without a time or a customer keep
    NULLs. ``hot_customers`` are split across tasks as in ``fct_orders``.
    """
    history = Window.partitionBy("customer_id").orderBy("valid_from")
    versions = (customer_snapshot.where(F.col("customer_id").isNotNull())
                .select(F.col("customer_id").alias("__cid"), "customer_segment", "city", "state", "country",
                        "valid_from", F.col("valid_to").alias("__to"),
                        (F.row_number().over(history) == 1).alias("__first")))
    valid = ((F.col("__first") | (F.col("valid_from") <= F.col("order_date")))
             & (F.col("__to").isNull() | (F.col("order_date") < F.col("__to"))) & F.col("order_date").isNotNull())
    orders = stg_orders.select("order_id", "customer_id", "order_date", "order_value_usd")
    joined = salted_left_join(orders, versions, "customer_id", "__cid", hot_customers or [],
                              F.xxhash64("order_id", "order_date"), also=valid)
    return joined.drop("__cid", "__to", "__first")


def fct_returns(stg_order_returns: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Each return with its order's customer, value and place, and the refund percentage."""
    orders = stg_orders.select(
        F.col("order_id").alias("o_order_id"), "customer_id", "order_value_usd",
        "order_country", "order_region")
    joined = left_join_outside_nulls(stg_order_returns, orders, F.col("order_id"),
                                     F.col("order_id") == F.col("o_order_id"))
    return joined.select(
        "return_id", "order_id", "return_date", "return_reason", "refund_amount", "days_to_return",
        "customer_id", "order_value_usd", "order_country", "order_region",
        refund_rate_pct(F.col("refund_amount"), F.col("order_value_usd")).alias("refund_rate_pct"))


def fct_shipping_performance(stg_shipping: DataFrame) -> DataFrame:
    """Each order's shipping row with an on-time flag."""
    return stg_shipping.select("*", is_on_time(F.col("delivery_status")).alias("is_on_time"))
