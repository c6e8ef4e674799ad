"""Publishing order lines to topics kept as files, and working off what failed to be sent.

A topic is a folder of broker-shaped messages. It stands in for a broker where
there is none; ``messages.publish_order_lines`` sends the same messages to Kafka.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, Window, functions as F, types as T

from martforge.sources.tables import write_overwrite
from martforge.streaming.messages import (DEAD_LETTER_TOPIC, ORDERS_TOPIC, decode_orders, encode_order_lines,
                                          encoding_error)

log = logging.getLogger(__name__)

STORED_MESSAGE = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()), T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType())])

# Partitions of a topic, and source lines that go to one of them before the next takes over.
TOPIC_PARTITIONS = 12
BLOCK = 10_000


def assign_offsets(messages: DataFrame, partitions: int = TOPIC_PARTITIONS, block: int = BLOCK) -> DataFrame:
    """Add ``partition`` and ``offset`` to messages with a ``topic`` and a ``source_line``.

    Blocks of source lines are dealt to the partitions in turn. An offset is the
    message's place in its block plus all that earlier blocks of its partition hold,
    so offsets follow the source lines without gaps and no task sees a whole partition.
    """
    blocks = ["topic", "__block"]
    placed = (messages.withColumn("__block", F.floor(F.col("source_line") / F.lit(block)).cast("long"))
              .withColumn("__place", F.row_number().over(Window.partitionBy(*blocks).orderBy("source_line"))))
    partition = F.pmod(F.col("__block"), F.lit(partitions)).cast("int")
    sizes = messages.groupBy("topic", F.floor(F.col("source_line") / F.lit(block)).cast("long").alias("__block")).count()
    earlier = (Window.partitionBy("topic", partition).orderBy("__block")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select(*blocks, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__start"))
    return (placed.join(starts, blocks)
            .withColumns({"partition": partition, "offset": F.col("__start") + F.col("__place") - 1})
            .drop("__block", "__place", "__start"))


def publish_with_offsets(order_lines: DataFrame, sent_at: datetime, path: str) -> DataFrame:
    """Store one message per order line, on the orders topic or, if it can't be encoded, on the dead-letter topic.

    Returns the stored messages and logs how many each topic holds.
    """
    spark = order_lines.sparkSession
    encoded = encode_order_lines(order_lines, sent_at)
    sent = F.col("value").isNotNull()
    messages = encoded.select(
        "source_line", "key", F.when(sent, F.lit(ORDERS_TOPIC)).otherwise(F.lit(DEAD_LETTER_TOPIC)).alias("topic"),
        F.coalesce("value", encoding_error(F.col("source_line"))).alias("value"))
    write_overwrite(assign_offsets(messages).drop("source_line"), path, partition_by=["topic"])
    stored = spark.read.schema(STORED_MESSAGE).parquet(path).select("topic", "partition", "offset", "key", "value")
    counts = {row["topic"]: row["count"] for row in stored.groupBy("topic").count().collect()}
    log.info("Published %d order lines, %d failed", counts.get(ORDERS_TOPIC, 0), counts.get(DEAD_LETTER_TOPIC, 0))
    return stored


def read_dead_letters(messages: DataFrame) -> DataFrame:
    """Dead letters with the source line they name, NULL where they are no object with a whole-number ``index``.

    Parsed as the only element of a list, so that text behind the object makes it unreadable.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit("]")))
    alone = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    index = F.try_variant_get(parsed, "$[0].index", "variant")
    whole = alone & (F.schema_of_variant(index) == F.lit("BIGINT"))
    return messages.where(F.col("topic") == F.lit(DEAD_LETTER_TOPIC)).select(
        "partition", "offset", "timestamp", "value",
        F.when(whole, F.try_variant_get(parsed, "$[0].index", "long")).alias("source_line"),
        F.try_variant_get(parsed, "$[0].error", "string").alias("error"))


def failed_lines(dead: DataFrame, order_messages: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One row per order line that dead letters name, and whether a readable message has its item id after all."""
    latest = F.struct("timestamp", "partition", "offset")
    named = (dead.where(F.col("source_line").isNotNull()).groupBy("source_line")
             .agg(F.count(F.lit(1)).alias("failures"), F.max_by("error", latest).alias("last_error")))
    lines = order_lines.select("source_line", "order_id", "order_item_id").join(named, "source_line")
    arrived = (decode_orders(order_messages.where(F.col("topic") == F.lit(ORDERS_TOPIC)))
               .where(~F.col("__failed") & F.col("order_item_id").isNotNull())
               .select("order_item_id", F.lit(True).alias("__arrived")).distinct())
    return lines.join(arrived, "order_item_id", "left").select(
        "source_line", "order_id", "order_item_id", "failures", "last_error",
        F.coalesce("__arrived", F.lit(False)).alias("delivered"))


def redeliver(dead_letter_messages: DataFrame, order_messages: DataFrame, order_lines: DataFrame,
              sent_at: datetime, root: str) -> DataFrame:
    """Send every failed and undelivered order line once, and set unusable dead letters aside.

    Writes ``failed_lines``, ``resent`` (topics with offsets of their own) and
    ``quarantine`` (position and value) below ``root``. Returns the failed lines.
    """
    spark = order_lines.sparkSession
    dead = read_dead_letters(dead_letter_messages)
    write_overwrite(failed_lines(dead, order_messages, order_lines), f"{root}/failed_lines")
    failed = spark.read.parquet(f"{root}/failed_lines")
    publish_with_offsets(order_lines.join(failed.where(~F.col("delivered")).select("source_line"),
                                          "source_line", "left_semi"), sent_at, f"{root}/resent")
    unusable = dead.join(failed.select("source_line"), "source_line", "left_anti")
    write_overwrite(unusable.select("partition", "offset", "value"), f"{root}/quarantine")
    return failed
