"""Type 2 snapshots of customers and products, stored as one table version per run.

A snapshot job reads the newest version, applies ``scd2_apply`` for the run
time and writes the result as a new version folder named after the run time;
readers take the newest version. Parquet tables cannot be overwritten while
being read, so versions are never changed in place.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martforge.functions.text import text_columns
from martforge.operators.history import StaleRunTime, scd2_apply
from martforge.plans.staging import customer_projection, product_projection
from martforge.streaming.commit import write_once

CUSTOMER_CHECK_COLUMNS = ["city", "state", "country", "customer_segment"]
PRODUCT_CHECK_COLUMNS = ["product_price", "product_status"]

_VERSION_FORMAT = "%Y%m%dT%H%M%S"


def latest_row_per_key(silver_orders: DataFrame, project, key: str) -> DataFrame:
    """Per key, the projected staging columns of its row with the latest order time.

    ``project`` is a staging projection (customers or products) applied to the
    all-text copy of Silver orders. NULL order times rank below every time;
    ties go to the larger ``source_line``. ``row_number() == 1`` plans as a
    WindowGroupLimit, so a key with many orders is cut to one row per task
    before the shuffle.
    """
    base = silver_orders.selectExpr(*text_columns(silver_orders),
                                    "order_date AS __od", "source_line AS __sl")
    projected = project(base, "__od", "__sl")
    latest = Window.partitionBy(key).orderBy(F.col("__od").desc_nulls_last(), F.col("__sl").desc())
    return (projected.withColumn("__rn", F.row_number().over(latest))
            .where(F.col("__rn") == 1)
            .drop("__rn", "__od", "__sl"))


def customer_snapshot_input(silver_orders: DataFrame) -> DataFrame:
    """One row per customer id: its nine customer columns as of its latest order."""
    return latest_row_per_key(silver_orders, customer_projection, "customer_id")


def product_snapshot_input(silver_orders: DataFrame) -> DataFrame:
    """One row per product id: its six product columns as of its latest order."""
    return latest_row_per_key(silver_orders, product_projection, "product_id")


def version_path(root: str, run_time: datetime) -> str:
    return f"{root.rstrip('/')}/v={run_time.strftime(_VERSION_FORMAT)}"


def _versions(spark: SparkSession, root: str) -> list[datetime]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            found.append(datetime.strptime(name[2:], _VERSION_FORMAT))
    return sorted(found)


def read_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest version of a snapshot, or None when it has none."""
    versions = _versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(version_path(root, versions[-1]))


def extend_snapshot(spark: SparkSession, root: str, incoming: DataFrame, key: str,
                    check_cols: list[str], run_time: datetime) -> DataFrame:
    """Apply one run at ``run_time`` and store the result as a new version.

    Rerunning the newest run time changes nothing; an older run time, or one
    not later than the newest recorded change, is rejected.
    """
    versions = _versions(spark, root)
    if versions and run_time == versions[-1]:
        return spark.read.parquet(version_path(root, run_time))
    if versions and run_time < versions[-1]:
        raise StaleRunTime(f"run time {run_time} is older than snapshot version {versions[-1]}")
    current = read_snapshot(spark, root)
    result = scd2_apply(current, incoming, key, check_cols, run_time)
    target = version_path(root, run_time)
    write_once(result, root, target)
    return spark.read.parquet(target)
