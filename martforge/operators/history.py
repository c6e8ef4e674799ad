"""Type 2 history and keyed inserts, written as joins and unions.

Parquet tables have no MERGE, so each operator is a pure function from the
current table and the incoming rows to the next table; the caller writes the
result as a new table version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from martforge.operators.dedup import keep_first
from martforge.sources.tables import append_counted

SCD_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")


class StaleRunTime(ValueError):
    """A snapshot run time is not later than the newest change already recorded."""


class DuplicateKeys(ValueError):
    """The incoming rows of a snapshot run hold a key more than once."""


def _null_safe_differs(left: Column, right: Column) -> Column:
    return ~left.eqNullSafe(right)


def empty_snapshot(incoming: DataFrame) -> DataFrame:
    """A snapshot with no rows and the columns of ``incoming`` plus the history columns."""
    ts = F.lit(None).cast("timestamp_ntz")
    return incoming.limit(0).select(
        "*", F.lit(None).cast("string").alias("scd_id"), ts.alias("updated_at"),
        ts.alias("valid_from"), ts.alias("valid_to"))


def latest_change(snapshot: DataFrame) -> datetime | None:
    """The newest ``updated_at`` in a snapshot (a one-row aggregate)."""
    return snapshot.agg(F.max("updated_at")).first()[0]


def scd2_apply(snapshot: DataFrame | None, incoming: DataFrame, key: str,
               check_cols: list[str], run_time: datetime, *,
               order_by: list[str] | None = None, validate: bool = True) -> DataFrame:
    """Next version of a Type 2 snapshot after one run at ``run_time``.

    A new key opens a row. When any check column differs, NULL-safely, from the
    key's open row, that row closes at ``run_time`` and a new one opens at the
    same instant. Other column changes and vanished keys change nothing.
    ``incoming`` must hold one row per key, else ``DuplicateKeys`` is raised;
    pass ``order_by`` to keep the first row per key instead.
    """
    if order_by:
        incoming = keep_first(incoming, [key], order_by)
    elif validate:
        repeated = (incoming.groupBy(F.struct(F.col(key)).alias("__k")).count()
                    .where(F.col("count") > 1).limit(1).collect())
        if repeated:
            raise DuplicateKeys(f"incoming rows repeat {key} {repeated[0]['__k'][0]!r}; give an ordering")
    if snapshot is None:
        snapshot = empty_snapshot(incoming)
    elif validate:
        newest = latest_change(snapshot)
        if newest is not None and run_time <= newest:
            raise StaleRunTime(f"run time {run_time} is not later than the newest change {newest}")
    data_cols = [c for c in incoming.columns]
    run_ts = F.lit(run_time).cast("timestamp_ntz")
    is_open = F.col("valid_to").isNull()
    open_rows = snapshot.where(is_open)
    closed_rows = snapshot.where(~is_open)

    # Pair each open row with the incoming row of its key; a struct key makes
    # NULL keys match each other while keeping a plain hash-partitioned join.
    joined = (open_rows.select(F.struct(F.col(key)).alias("__k"),
                               F.struct(*[F.col(c) for c in open_rows.columns]).alias("o"))
              .join(incoming.select(F.struct(F.col(key)).alias("__k"),
                                    F.struct(*[F.col(c) for c in data_cols]).alias("i")),
                    "__k", "full"))
    changed = F.lit(False)
    for c in check_cols:
        changed = changed | _null_safe_differs(F.col(f"o.{c}"), F.col(f"i.{c}"))
    has_open = F.col("o").isNotNull()
    has_new = F.col("i").isNotNull()

    kept_or_closed = joined.where(has_open).select(
        *[F.col(f"o.{c}").alias(c) for c in data_cols],
        F.col("o.scd_id").alias("scd_id"),
        F.col("o.updated_at").alias("updated_at"),
        F.col("o.valid_from").alias("valid_from"),
        F.when(has_new & changed, run_ts).otherwise(F.col("o.valid_to")).alias("valid_to"),
    )
    opened = joined.where(has_new & (~has_open | changed)).select(
        *[F.col(f"i.{c}").alias(c) for c in data_cols],
        F.md5(F.concat_ws("|", F.coalesce(F.col(f"i.{key}").cast("string"), F.lit("<null>")),
                          F.lit(run_time.isoformat()))).alias("scd_id"),
        run_ts.alias("updated_at"),
        run_ts.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    return closed_rows.select(*data_cols, *SCD_COLUMNS).unionByName(kept_or_closed).unionByName(opened)


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: str,
                     order_by: list[str]) -> DataFrame:
    """The target plus the first incoming row of every key the target lacks.

    Existing keys keep their target row even where incoming rows differ, so
    applying the same insert again changes nothing. Keys match exactly; a NULL
    key matches a NULL key.
    """
    fresh = keep_first(incoming, [key], order_by)
    existing = target.select(F.struct(F.col(key)).alias("__k")).distinct()
    new_rows = (fresh.withColumn("__k", F.struct(F.col(key)))
                     .join(existing, "__k", "left_anti")
                     .drop("__k"))
    return target.unionByName(new_rows.select(*target.columns))


def append_if_absent(spark, path: str, incoming: DataFrame, key: str, order_by: list[str]) -> int:
    """Append to the table at ``path`` the first incoming row of every key it lacks.

    Only new keys are written (an append); existing rows are never rewritten,
    so running the same insert again appends nothing. Returns rows appended.
    """
    target = spark.read.parquet(path)
    fresh = keep_first(incoming, [key], order_by)
    existing = target.select(F.struct(F.col(key)).alias("__k")).distinct()
    new_rows = (fresh.withColumn("__k", F.struct(F.col(key)))
                     .join(existing, "__k", "left_anti")
                     .select(*target.columns))
    return append_counted(new_rows, path)
