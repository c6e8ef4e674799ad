"""Exact ranks over a whole table without a single-partition sort.

A window with no partition key sorts every row in one task. Here values are
first reduced to a histogram of distinct values (partial aggregation absorbs
values held by many rows), the distinct values are split into balanced
buckets by approximate quantiles, prefix counts are taken per bucket and
across the small bucket table, and the exact counts are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

DEFAULT_BUCKETS = 64
# Distinct values per bucket the within-bucket windows are sized for.
VALUES_PER_BUCKET = 1_000_000
MAX_BUCKETS = 4096


def bucket_count(distinct_values: int) -> int:
    """Buckets so that each holds about ``VALUES_PER_BUCKET`` distinct values."""
    needed = -(-distinct_values // VALUES_PER_BUCKET)
    return max(DEFAULT_BUCKETS, min(MAX_BUCKETS, needed))


def count_strictly_below(df: DataFrame, value: str, out: str,
                         buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out``: the number of rows of ``df`` whose ``value`` is strictly smaller.

    NULL values get NULL. The bucket boundaries only balance the work; the
    counts are exact.
    """
    hist = (df.where(F.col(value).isNotNull())
              .groupBy(F.col(value).alias("__v"))
              .agg(F.count(F.lit(1)).alias("__n")))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = hist.agg(F.percentile_approx("__v", probs, 10_000).alias("__bounds"))
    bucketed = hist.crossJoin(F.broadcast(bounds)).withColumn(
        "__b", F.size(F.filter("__bounds", lambda x: x <= F.col("__v")))).drop("__bounds")

    per_bucket = bucketed.groupBy("__b").agg(F.sum("__n").alias("__bn"))
    # At most ``buckets`` rows: a single-partition window here is cheap.
    offsets = per_bucket.select(
        "__b",
        F.coalesce(F.sum("__bn").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__b").orderBy("__v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (bucketed.withColumn("__below_in", F.coalesce(F.sum("__n").over(within), F.lit(0)))
                      .join(F.broadcast(offsets), "__b")
                      .select(F.col("__v"), (F.col("__offset") + F.col("__below_in")).alias(out)))
    return df.join(ranked, df[value] == ranked["__v"], "left").drop("__v")


def count_strictly_below_many(df: DataFrame, key: str, values: dict[str, str],
                              buckets: int | None = None) -> DataFrame:
    """``count_strictly_below`` for several value columns in one pass.

    The values are stacked into (measure, value) pairs so a single histogram,
    a single set of quantile boundaries per measure and a single join serve
    every measure; the counts are pivoted back per ``key``, which must be
    unique in ``df``. Without ``buckets``, their number follows an approximate
    count of distinct values, so no window task grows with the data.
    """
    # A struct key lets a NULL key match itself in the joins below.
    stacked = df.select(
        F.struct(F.col(key)).alias("__key"),
        F.explode(F.array(*[F.struct(F.lit(col).alias("m"), F.col(col).cast("double").alias("v"))
                            for col in values])).alias("__p")
    ).select("__key", F.col("__p.m").alias("__m"), F.col("__p.v").alias("__v"))
    hist = (stacked.where(F.col("__v").isNotNull())
            .groupBy("__m", "__v").agg(F.count(F.lit(1)).alias("__n")))
    if buckets is None:
        widest = (stacked.groupBy("__m").agg(F.approx_count_distinct("__v").alias("__d"))
                  .agg(F.max("__d")).first()[0])
        buckets = bucket_count(widest or 0)
    probs = [i / buckets for i in range(1, buckets)]
    # One row per measure: safe to broadcast.
    bounds = hist.groupBy("__m").agg(F.percentile_approx("__v", probs, 10_000).alias("__bounds"))
    bucketed = (hist.join(F.broadcast(bounds), "__m")
                .withColumn("__b", F.size(F.filter("__bounds", lambda x: x <= F.col("__v"))))
                .drop("__bounds"))
    per_bucket = bucketed.groupBy("__m", "__b").agg(F.sum("__n").alias("__bn"))
    # At most ``buckets`` rows per measure.
    offsets = per_bucket.select(
        "__m", "__b",
        F.coalesce(F.sum("__bn").over(Window.partitionBy("__m").orderBy("__b")
                                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"))
    within = (Window.partitionBy("__m", "__b").orderBy("__v")
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (bucketed.withColumn("__below_in", F.coalesce(F.sum("__n").over(within), F.lit(0)))
              .join(F.broadcast(offsets), ["__m", "__b"])
              .select("__m", "__v", (F.col("__offset") + F.col("__below_in")).alias("__below")))
    counts = (stacked.join(ranked, ["__m", "__v"], "left")
              .groupBy("__key")
              .agg(*[F.max(F.when(F.col("__m") == F.lit(col), F.col("__below"))).alias(out)
                     for col, out in values.items()]))
    return (df.withColumn("__key", F.struct(F.col(key)))
            .join(counts, "__key", "left")
            .drop("__key"))
