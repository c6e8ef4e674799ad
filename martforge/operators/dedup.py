"""Keep-first deduplication in source order, and its row audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

_RANK = "__first_rank"


def keep_first(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Keep, per key, the whole row that comes first in ``order_by``; NULL keys form one group.

    ``row_number() == 1`` plans as a WindowGroupLimit: a partial limit runs on
    each input partition before the shuffle, so a key holding a large share of
    the rows is reduced to one row per task before it is exchanged.
    ``order_by`` must be unique (such as a source position) for the result to
    be deterministic.
    """
    window = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*[F.col(c).asc() for c in order_by])
    return (df.withColumn(_RANK, F.row_number().over(window))
              .where(F.col(_RANK) == 1)
              .drop(_RANK))


def dedup_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows before deduplication and distinct key values (NULL counts as one value)."""
    return df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_distinct(F.struct(F.col(key))).alias("rows_after"),
    )
