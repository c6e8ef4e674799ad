"""The previous row of each row within a key, without sending a hot key to one task.

A window partitioned by the key alone puts every row of a key in one task; a
shared account holding a large share of the orders would make that task the
whole job. Instead rows are windowed per (key, bucket), where the bucket is a
coarse, order-preserving slice of the ordering (for example the day), and
the first row of each bucket takes the last row of the key's previous
non-empty bucket from a small per-(key, bucket) summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def with_previous(df: DataFrame, key: str, order_by: list[str], carry: list[str],
                  bucket: Column, prev_col: str = "prev") -> DataFrame:
    """Add ``prev_col``: a struct of ``carry`` from the previous row of the same key.

    Rows are ordered by ``order_by`` (which must be unique within a key);
    ``bucket`` must be non-decreasing in that order. The first row of a key
    gets NULL. NULL keys form one key.

    Both windows share the (key, bucket) partitioning, so the rows are
    shuffled once; each bucket's last row is read from the same windowed rows,
    and only that one-row-per-bucket summary moves again.
    """
    k = "__key"
    b = "__bucket"
    base = df.withColumn(k, F.struct(F.col(key))).withColumn(b, bucket)
    order = [F.col(c) for c in order_by]
    forward = Window.partitionBy(k, b).orderBy(*[c.asc() for c in order])
    backward = Window.partitionBy(k, b).orderBy(*[c.desc() for c in order])
    carried = F.struct(*[F.col(c) for c in carry])
    rows = (base.withColumn("__prev_in", F.lag(carried).over(forward))
                .withColumn("__rn", F.row_number().over(forward))
                .withColumn("__last", F.when(F.row_number().over(backward) == 1, carried)))

    summary = rows.where(F.col("__last").isNotNull()).select(k, b, "__last")
    # One row per (key, bucket): even the hottest key has only as many rows
    # here as it has buckets.
    across = Window.partitionBy(k).orderBy(b)
    boundary = summary.select(k, b, F.lag("__last").over(across).alias("__prev_bucket"))

    joined = rows.join(boundary, [k, b], "left")
    prev = F.when(F.col("__rn") == 1, F.col("__prev_bucket")).otherwise(F.col("__prev_in"))
    return (joined.withColumn(prev_col, prev)
            .drop(k, b, "__prev_in", "__rn", "__last", "__prev_bucket"))


def extreme_before(df: DataFrame, key: str, position: Column, value_col: str, out: str,
                   kind: str = "max", block_size: int = 10_000) -> DataFrame:
    """Add ``out``: the largest (``kind="max"``) or smallest value among rows of the same key
    with a smaller ``position``.

    ``position`` is an integer column (an offset, or its negation to look at
    later rows). Rows are windowed per (key, block of ``block_size``
    positions), and the extreme of all earlier blocks comes from a
    one-row-per-block summary, so a key with a large share of the rows is
    still spread over many tasks. A key's first row gets NULL.
    """
    agg = {"max": F.max, "min": F.min}[kind]
    pick = {"max": F.greatest, "min": F.least}[kind]
    k = "__key"
    b = "__block"
    p = "__pos"
    base = (df.withColumn(k, F.struct(F.col(key)))
              .withColumn(p, position.cast("long"))
              .withColumn(b, F.floor(F.col(p) / F.lit(block_size)).cast("long")))
    earlier_in_block = Window.partitionBy(k, b).orderBy(p).rowsBetween(Window.unboundedPreceding, -1)
    rows = base.withColumn("__in_block", agg(value_col).over(earlier_in_block))
    blocks = base.groupBy(k, b).agg(agg(value_col).alias("__block_extreme"))
    # One row per block of a key: small even for the hottest key.
    earlier_blocks = Window.partitionBy(k).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select(k, b, agg("__block_extreme").over(earlier_blocks).alias("__before_block"))
    joined = rows.join(prefix, [k, b], "left")
    best = pick(F.col("__in_block"), F.col("__before_block"))
    return joined.withColumn(out, best).drop(k, b, p, "__in_block", "__before_block")
