"""The scheduled refresh: take in a dump of the broker, stream its orders on, load them, report the run.

Dumps may overlap. A run takes in only messages beyond the highest offset that is
already there, as one new folder of the stream's inbox. The stream and the load keep
their checkpoints, so each run goes on where the last one stopped, and a run that
died is finished by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from martforge.schemas import BROKER_MESSAGE
from martforge.streaming import downstream, order_stream
from martforge.streaming.commit import commit_epoch, committed_epochs
from martforge.streaming.messages import ORDERS_TOPIC

REPORT_COLUMNS = ["run", "partition", "received", "failed", "kept", "raw_rows"]

_REPORT = T.StructType([T.StructField("run", T.IntegerType()), T.StructField("partition", T.IntegerType()),
                        *[T.StructField(name, T.LongType()) for name in (*REPORT_COLUMNS[2:], "last_epoch")]])


def _read(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All committed versions of a table with their ``epoch``; no rows before the first one."""
    if not committed_epochs(spark, table):
        return spark.createDataFrame([], schema).withColumn("epoch", F.lit(None).cast("long"))
    with_epoch = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    return spark.read.schema(with_epoch).option("basePath", table).parquet(f"{table}/epoch=*")


def take_in(spark: SparkSession, messages: DataFrame, inbox: str) -> None:
    """Add to the inbox the order messages beyond the highest offset it holds per partition."""
    # One row per broker partition.
    highest = F.broadcast(_read(spark, inbox, BROKER_MESSAGE).groupBy("partition")
                          .agg(F.max("offset").alias("__highest")))
    new = (messages.where(F.col("topic") == F.lit(ORDERS_TOPIC)).join(highest, "partition", "left")
           .where(F.col("__highest").isNull() | (F.col("offset") > F.col("__highest"))))
    commit_epoch(new.select(*BROKER_MESSAGE.names), inbox, len(committed_epochs(spark, inbox)))


def refresh(spark: SparkSession, messages: DataFrame, stream_dir: str) -> DataFrame:
    """Run once over ``messages``; the reports of all runs so far.

    A report has one row per partition with new messages. Without any, nothing changes.
    """
    layout = order_stream.StreamLayout(stream_dir)
    inbox, raw, reports = f"{stream_dir}/inbox", f"{stream_dir}/RAW_STREAM_ORDERS", f"{stream_dir}/runs"
    take_in(spark, messages, inbox)
    stream = spark.readStream.schema(BROKER_MESSAGE).parquet(inbox)
    order_stream.start_order_stream(stream, layout).awaitTermination()
    downstream.start_stream_to_raw(downstream.silver_file_stream(spark, layout.silver), raw,
                                   f"{stream_dir}/_raw_checkpoint").awaitTermination()

    done = _read(spark, reports, _REPORT)
    reported, runs = done.agg(F.max("last_epoch"), F.max("run")).first()
    counts = _read(spark, layout.batch_counts, order_stream.BATCH_COUNT_SCHEMA)
    fresh = counts.where(F.col("epoch") > F.lit(-1 if reported is None else reported))
    last = fresh.agg(F.max("epoch")).first()[0]
    if last is not None:
        loaded = (spark.read.parquet(raw).groupBy(F.col("partition").cast("int").alias("partition"))
                  .agg(F.count(F.lit(1)).alias("raw_rows")))
        report = (fresh.groupBy("partition")
                  .agg(*[F.sum(name).cast("long").alias(name) for name in ("received", "failed", "kept")])
                  .join(loaded, "partition", "left")
                  .select(F.lit((runs or 0) + 1).alias("run"), "partition", "received", "failed", "kept",
                          F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"), F.lit(last).cast("long").alias("last_epoch")))
        commit_epoch(report, reports, runs or 0)
    return _read(spark, reports, _REPORT).select(*REPORT_COLUMNS)
