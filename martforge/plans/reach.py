"""How many different customers ordered in any span of time, from one small summary per day.

A day's summary is a distinct-count sketch. Sketches of several days add up without
counting a customer twice, so no question needs the order lines again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, functions as F

from martforge.functions.dates import parse_order_time

# 2^14 registers: 16 KB a day at most, and a standard error below 1%.
SKETCH_BITS = 14


def daily_customer_sketches(order_lines: DataFrame) -> DataFrame:
    """One row per order day: ``order_day, customers``, a sketch of the customer ids that ordered that day."""
    day = F.to_date(parse_order_time(F.col("order_date_dateorders"))).alias("order_day")
    return (order_lines.select(day, "order_customer_id")
            .where(F.col("order_day").isNotNull() & F.col("order_customer_id").isNotNull())
            .groupBy("order_day").agg(F.hll_sketch_agg("order_customer_id", SKETCH_BITS).alias("customers")))


def customers_between(sketches: DataFrame, first_day: date, last_day: date) -> int:
    """Estimated number of different customers from ``first_day`` to ``last_day``, both included."""
    union = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return sketches.where(F.col("order_day").between(first_day, last_day)).agg(union).first()[0] or 0


def customers_by_months(sketches: DataFrame) -> DataFrame:
    """The estimate for every pair of months with orders: ``first_month, last_month, customers``.

    Days are merged into months first, so what follows has one row per month, or per pair of them.
    """
    months = (sketches.groupBy(F.trunc("order_day", "month").alias("last_month"))
              .agg(F.hll_union_agg("customers").alias("customers")))
    so_far = Window.orderBy("last_month")
    pairs = (months.withColumn("first_months", F.collect_list("last_month").over(so_far))
             .withColumn("first_month", F.explode("first_months")))
    # From the first month on, each further month is merged into the sketch of those before it.
    growing = Window.partitionBy("first_month").orderBy("last_month")
    return pairs.select("first_month", "last_month",
                        F.hll_sketch_estimate(F.hll_union_agg("customers").over(growing)).alias("customers"))
