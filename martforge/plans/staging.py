"""Staging models: renamed and tolerantly typed projections of the all-text RAW tables.

Every cast is a ``try_cast`` so an unreadable value becomes NULL instead of
failing the run. Integers go through ``decimal(38,0)`` so text such as 3.0
is accepted (and 3.5 rounds to 4) rather than rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from martforge.functions.dates import parse_order_time
from martforge.functions.flags import normalize_text, upper_is_true
from martforge.functions.values import safe_ratio


def to_double(text: str) -> Column:
    return F.col(text).try_cast("double")


def to_long(text: str) -> Column:
    return F.col(text).try_cast("decimal(38,0)").try_cast("long")


def to_date(text: str) -> Column:
    return F.col(text).try_cast("date")


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per Silver order with text keys, doubles for money and the re-parsed order time."""
    return raw_orders.select(
        F.col("order_id").alias("order_id"),
        F.col("order_customer_id").alias("customer_id"),
        "order_status", "order_region", "order_country", "order_city", "order_state", "market",
        to_double("sales").alias("sales"),
        to_long("order_item_quantity").alias("order_quantity"),
        to_double("order_item_discount").alias("discount"),
        to_double("order_profit_per_order").alias("profit"),
        to_double("benefit_per_order").alias("benefit_per_order"),
        to_double("order_value_usd").alias("order_value_usd"),
        to_double("order_value_gbp").alias("order_value_gbp"),
        to_double("order_value_eur").alias("order_value_eur"),
        parse_order_time(F.col("order_date_dateorders")).alias("order_date"),
        to_long("order_month").alias("order_month"),
        to_long("order_quarter").alias("order_quarter"),
        to_long("order_year").alias("order_year"),
        F.col("is_weekend").alias("is_weekend"),
        "delivery_status",
        to_long("late_delivery_risk").alias("late_delivery_risk"),
        "shipping_mode", "processed_at")


CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "email", "customer_segment",
                    "city", "state", "country", "zipcode")


def customer_projection(raw_orders: DataFrame, *carry: str | Column) -> DataFrame:
    """The nine customer columns of each order (plus ``carry``), before making them distinct."""
    return raw_orders.select(
        F.col("order_customer_id").alias("customer_id"),
        F.col("customer_fname").alias("first_name"),
        F.col("customer_lname").alias("last_name"),
        F.col("customer_email").alias("email"),
        "customer_segment",
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        F.col("customer_country").alias("country"),
        F.col("customer_zipcode").alias("zipcode"),
        *carry)


def customer_orders(raw_orders: DataFrame) -> DataFrame:
    """Each order's nine customer columns with its order id, USD value and parsed order time."""
    return customer_projection(
        raw_orders, F.col("order_id"),
        to_double("order_value_usd").alias("order_value_usd"),
        parse_order_time(F.col("order_date_dateorders")).alias("order_date"))


def stg_customers(raw_orders: DataFrame) -> DataFrame:
    """Distinct customer rows; a customer seen at two addresses has two rows."""
    return customer_projection(raw_orders).distinct()


PRODUCT_COLUMNS = ("product_id", "product_name", "category_name", "department_name",
                   "product_price", "product_status")


def product_projection(raw_orders: DataFrame, *carry: str | Column) -> DataFrame:
    """The six product columns of each order (plus ``carry``), before making them distinct."""
    return raw_orders.select(
        F.col("product_card_id").alias("product_id"),
        "product_name", "category_name", "department_name",
        to_double("product_price").alias("product_price"),
        F.col("product_status").alias("product_status"),
        *carry)


def stg_products(raw_orders: DataFrame) -> DataFrame:
    """Distinct product rows with a typed price; a repriced product has one row per price seen."""
    return product_projection(raw_orders).distinct()


def stg_shipping(raw_orders: DataFrame) -> DataFrame:
    """Shipping mode, status, real and scheduled days, the delay and parsed times per order."""
    real = to_long("days_for_shipping_real")
    scheduled = to_long("days_for_shipment_scheduled")
    return raw_orders.select(
        "order_id", "shipping_mode", "delivery_status",
        to_long("late_delivery_risk").alias("late_delivery_risk"),
        real.alias("days_shipping_real"),
        scheduled.alias("days_shipping_scheduled"),
        (real - scheduled).alias("shipping_delay_days"),
        parse_order_time(F.col("shipping_date_dateorders")).alias("shipping_date"),
        parse_order_time(F.col("order_date_dateorders")).alias("order_date"))


def stg_order_returns(raw_returns: DataFrame) -> DataFrame:
    """Typed returns: date, refund as a double and age in days."""
    return raw_returns.select(
        "return_id", "order_id", to_date("return_date").alias("return_date"), "return_reason",
        to_double("refund_amount").alias("refund_amount"),
        to_long("days_to_return").alias("days_to_return"), "processed_at")


def stg_customer_complaints(raw_complaints: DataFrame) -> DataFrame:
    """Typed complaints: date and a resolved flag from the Silver flag's text."""
    return raw_complaints.select(
        "complaint_id", "customer_id", to_date("complaint_date").alias("complaint_date"),
        "complaint_type", upper_is_true(F.col("resolved")).alias("resolved"), "processed_at")


def stg_store_regions(raw_stores: DataFrame) -> DataFrame:
    """Typed stores with the region trimmed and upper-cased."""
    return raw_stores.select(
        "store_id", "store_name", "city", "country",
        normalize_text(F.col("region")).alias("region"), "manager_name",
        to_date("open_date").alias("open_date"), "processed_at")


def stg_exchange_rates(raw_orders: DataFrame) -> DataFrame:
    """Applied rates recovered as converted value over sales, distinct per run."""
    sales = to_double("sales")
    return (raw_orders.where(F.col("sales").isNotNull())
            .select(F.col("processed_at").alias("rate_date"),
                    safe_ratio(to_double("order_value_usd"), sales).alias("usd_rate"),
                    safe_ratio(to_double("order_value_gbp"), sales).alias("gbp_rate"),
                    safe_ratio(to_double("order_value_eur"), sales).alias("eur_rate"))
            .distinct())
