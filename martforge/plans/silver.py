"""Silver layer: one row per business key, parsed, enriched and stamped.

"First" is the row with the smallest ``source_line``, the row's position in
its landing export. Deduplication runs before any enrichment so the later
work only touches kept rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from martforge.functions.dates import (age_in_whole_days, calendar_parts, iso_text,
                                       parse_iso_date, parse_order_time)
from martforge.functions.flags import parse_truthy
from martforge.operators.dedup import keep_first
from martforge.sources.fx import run_day_rates

SOURCE_ORDER = ["source_line"]

# Entity, landing table and business key of each Silver table.
ENTITY_KEYS = (
    ("orders", "order_lines", "order_id"),
    ("returns", "order_returns", "return_id"),
    ("complaints", "customer_complaints", "complaint_id"),
    ("stores", "store_regions", "store_id"),
)


def silver_orders(bronze_orders: DataFrame, fx_rate_docs: DataFrame, as_of: datetime) -> DataFrame:
    """First line per order, with order time, calendar parts, converted values and a stamp.

    The run day's rates form a single-row frame, so the broadcast cross join
    adds three constant columns without moving the order rows.
    """
    first = keep_first(bronze_orders, ["order_id"], SOURCE_ORDER)
    rates = F.broadcast(run_day_rates(fx_rate_docs, as_of.date())
                        .select("rate_usd", "rate_gbp", "rate_eur"))
    order_date = parse_order_time(F.col("order_date_dateorders"))
    with_date = first.withColumn("order_date", order_date)
    parts = calendar_parts(F.col("order_date"))
    sales = F.col("sales")
    return (with_date.crossJoin(rates)
            .select(*[F.col(c) for c in bronze_orders.columns], "order_date",
                    *[expr.alias(name) for name, expr in parts.items()],
                    (sales * F.col("rate_usd")).alias("order_value_usd"),
                    (sales * F.col("rate_gbp")).alias("order_value_gbp"),
                    (sales * F.col("rate_eur")).alias("order_value_eur"),
                    F.lit(iso_text(as_of)).alias("processed_at")))


def orders_with_any_line(bronze_orders: DataFrame, predicate) -> DataFrame:
    """All lines of the orders that have at least one line matching ``predicate``.

    An order's first line is one of its lines, so a report that keeps only
    Silver orders whose first line matches ``predicate`` gets the same rows
    from ``silver_orders`` over this subset as over every line, while the
    deduplication shuffles only the candidate orders. The predicate reaches
    the Parquet scan; the candidate keys are a semi-join (a NULL order id
    matches itself).
    """
    keys = (bronze_orders.where(predicate)
            .select(F.struct(F.col("order_id")).alias("__k")).distinct())
    return (bronze_orders.withColumn("__k", F.struct(F.col("order_id")))
            .join(keys, "__k", "left_semi").drop("__k"))


def silver_returns(bronze_returns: DataFrame, as_of: datetime) -> DataFrame:
    """First row per return id with the refund as a double and the return's age in days."""
    first = keep_first(bronze_returns, ["return_id"], SOURCE_ORDER)
    return first.select(
        "source_line", "return_id", "order_id", F.col("return_date").cast("date").alias("return_date"),
        "return_reason", F.col("refund_amount").cast("double").alias("refund_amount"),
        age_in_whole_days(F.col("return_date"), as_of).alias("days_to_return"),
        F.lit(iso_text(as_of)).alias("processed_at"))


def silver_complaints(bronze_complaints: DataFrame, as_of: datetime) -> DataFrame:
    """First row per complaint id with ``resolved`` as a boolean that is never NULL."""
    first = keep_first(bronze_complaints, ["complaint_id"], SOURCE_ORDER)
    return first.select(
        "source_line", "complaint_id", "customer_id",
        F.col("complaint_date").cast("date").alias("complaint_date"), "complaint_type",
        parse_truthy(F.col("resolved")).alias("resolved"),
        F.lit(iso_text(as_of)).alias("processed_at"))


def silver_stores(bronze_stores: DataFrame, as_of: datetime) -> DataFrame:
    """First row per store id with the opening date parsed from strict ISO text."""
    first = keep_first(bronze_stores, ["store_id"], SOURCE_ORDER)
    return first.select(
        "source_line", "store_id", "store_name", "city", "country", "region", "manager_name",
        parse_iso_date(F.col("open_date")).alias("open_date"),
        F.lit(iso_text(as_of)).alias("processed_at"))
