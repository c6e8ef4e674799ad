"""Reading the landing tables a batch run works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.functions.values import nans_to_nulls

LANDING_TABLES = (
    "order_lines", "order_events", "order_events_later", "order_returns", "customer_complaints",
    "store_regions", "fx_rate_docs",
)


def landing_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_exported(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landing table exactly as exported, NaN included."""
    return spark.read.parquet(landing_path(root, name))


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landing table as Parquet, with NaN turned into NULL.

    Projections and filters applied later reach the Parquet scan, so jobs read
    only the columns and row groups they use.
    """
    return nans_to_nulls(read_exported(spark, root, name))
