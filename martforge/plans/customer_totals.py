"""Customer totals kept current as pieces of the order export arrive in any order.

An order counts by its first line so far. Every batch stores the first lines it brought, so a
later batch can replace one without changing a file: of all stored lines of an order the one with the
smallest ``source_line`` counts. Totals are computed anew only for customers that
gained or lost a first line, and stored per batch. A customer's newest row is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martforge.operators.dedup import keep_first
from martforge.plans.marts import customer_stats
from martforge.streaming.commit import exists, write_once

TOTALS_COLUMNS = ["batch", "customer_id", "total_orders", "lifetime_value_usd", "avg_order_value_usd",
                  "first_order_date", "last_order_date"]


def _same_order(left: DataFrame, right: DataFrame):
    """NULL order ids are one order, as in Silver."""
    return left["order_id"].eqNullSafe(right["order_id"])


def apply_batch(spark: SparkSession, root: str, batch: int, orders: DataFrame) -> DataFrame:
    """Add ``batch`` (from 1, rising) to the totals in ``root`` and return the rows of the customers it touched.

    ``orders`` holds the batch's first line per order with its Silver columns.
    A batch that was stored before changes nothing.
    """
    own, result = f"{root}/first_lines/batch={batch}", f"{root}/totals/batch={batch}"
    if exists(spark, result):
        return spark.read.parquet(result)
    new = orders.select("order_id", "source_line", F.col("order_customer_id").cast("string").alias("customer_id"),
                        "order_value_usd", "order_date")
    write_once(new, f"{root}/first_lines", own)
    new = spark.read.parquet(own)
    lines = spark.read.parquet(f"{root}/first_lines").where(F.col("batch") <= batch)
    # What these orders counted by until now; other orders stay as they are.
    counted = lines.where(F.col("batch") < batch)
    known = keep_first(counted.join(new.select("order_id"), _same_order(counted, new), "left_semi"),
                       ["order_id"], ["source_line"])
    known = known.select(F.col("order_id").alias("known_id"), F.col("source_line").alias("known_line"),
                         F.col("customer_id").alias("known_customer"))
    changed = (new.join(known, F.col("order_id").eqNullSafe(F.col("known_id")), "left")
               .where(F.col("known_line").isNull() | (F.col("source_line") < F.col("known_line"))))
    touched = (changed.select(F.explode(F.array("customer_id", "known_customer")).alias("customer_id"))
               .where(F.col("customer_id").isNotNull()).distinct())
    # A touched customer's line may since have been replaced by another customer's, so orders are judged whole.
    theirs = lines.join(touched, "customer_id", "left_semi").select("order_id").distinct()
    first = keep_first(lines.join(theirs, _same_order(lines, theirs), "left_semi"),
                       ["order_id"], ["source_line"])
    totals = (touched.join(customer_stats(first), "customer_id", "left")
              .withColumn("total_orders", F.coalesce("total_orders", F.lit(0).cast("long"))))
    write_once(totals, f"{root}/totals", result)
    return spark.read.parquet(result)


def totals_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every batch's touched customers with their totals after it."""
    return spark.read.parquet(f"{root}/totals").select(*TOTALS_COLUMNS)


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's totals after the newest batch that touched them."""
    newest = Window.partitionBy("customer_id").orderBy(F.desc("batch"))
    return (totals_by_batch(spark, root).withColumn("__rn", F.row_number().over(newest))
            .where(F.col("__rn") == 1).drop("__rn", "batch"))
