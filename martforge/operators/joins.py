"""Joins that keep rows with a NULL key out of the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def left_join_outside_nulls(left: DataFrame, right: DataFrame, left_key: Column,
                            condition: Column) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON ``condition``, where a NULL ``left_key`` never matches.

    Rows whose key is NULL would all hash to one shuffle partition, however
    many there are; they cannot match an equality condition, so they skip the
    join and get NULL right-hand columns. The result equals the plain left
    join. Column names of the two sides must not overlap.
    """
    matched = left.where(left_key.isNotNull()).join(right, condition, "left")
    unmatched = left.where(left_key.isNull()).select(
        *[F.col(f"`{c}`") for c in left.columns],
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields])
    return matched.unionByName(unmatched)


# Share of rows above which a key counts as hot, and how many ways a hot key
# is split.
HOT_KEY_SUPPORT = 0.01
SALTS = 32


def frequent_keys(df: DataFrame, column: str, support: float = HOT_KEY_SUPPORT) -> list:
    """Keys holding at least ``support`` of the non-NULL rows of ``column``.

    Spark's single-pass frequent-items sketch proposes at most 1 / ``support``
    candidates (it never misses a frequent key but proposes extra ones); one
    grouped count over the same column, with every other key folded into a
    single group, keeps the candidates that really are frequent. Both results
    are bounded by 1 / ``support`` rows, so they are safe to bring to the
    driver.
    """
    keys = df.select(column).where(F.col(column).isNotNull())
    row = keys.stat.freqItems([column], support).first()
    candidates = list(row[0]) if row and row[0] else []
    if not candidates:
        return []
    is_candidate = F.col(column).isin(*candidates)
    counts = (keys.groupBy(F.when(is_candidate, F.col(column)).alias("__key"))
              .agg(F.count(F.lit(1)).alias("__n")).collect())
    total = sum(r["__n"] for r in counts)
    return sorted(r["__key"] for r in counts if r["__key"] is not None and r["__n"] >= support * total)


def salted_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     hot_keys: list, spread: Column, salts: int = SALTS,
                     also: Column | None = None) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, splitting hot keys ``salts`` ways.

    Rows of ``left`` with a hot key are spread over ``salts`` sub-keys by
    ``spread`` (a deterministic column such as a hash of a unique id, so a
    retried task salts its rows the same way); the matching ``right`` rows
    are copied once per sub-key. Other keys join as usual on sub-key 0, and
    NULL keys skip the join. The result equals the plain left join. ``also``
    is a further condition on both sides, such as a range.
    """
    same = F.col(left_key) == F.col(right_key)
    if also is not None:
        same = same & also
    if not hot_keys:
        return left_join_outside_nulls(left, right, F.col(left_key), same)
    hot = F.array(*[F.lit(k) for k in hot_keys])
    salted_left = left.withColumn(
        "__salt", F.when(F.array_contains(hot, F.col(left_key)), F.pmod(spread, F.lit(salts))).otherwise(F.lit(0)))
    copies = F.when(F.array_contains(hot, F.col(right_key)), F.sequence(F.lit(0), F.lit(salts - 1))) \
        .otherwise(F.array(F.lit(0)))
    salted_right = right.withColumn("__rsalt", F.explode(copies))
    joined = left_join_outside_nulls(
        salted_left, salted_right, F.col(left_key),
        same & (F.col("__salt") == F.col("__rsalt")))
    return joined.drop("__salt", "__rsalt")
