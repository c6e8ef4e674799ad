"""Relational sources and sinks over JDBC.

Reads are split into parallel slices on a numeric column; Spark leaves the
first and last slices open-ended, so rows outside the bounds are read too and
every row is read exactly once whatever bounds are chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows per insert batch when loading a warehouse table.
LOAD_BATCH_SIZE = 10_000


def read_sliced(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                slices: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table in ``slices`` parallel range queries on ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=slices, properties=properties or {})


def slice_bounds(spark: SparkSession, url: str, table: str, column: str,
                 properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column``, queried in the database itself."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    lo, hi = row[0], row[1]
    return (int(lo) if lo is not None else 0, int(hi) if hi is not None else 0)


def truncate_load(df: DataFrame, url: str, table: str,
                  properties: dict[str, str] | None = None) -> None:
    """Create the table if absent, empty it and load ``df`` in batches of 10,000 rows.

    ``truncate`` keeps the existing table definition instead of dropping it.
    """
    (df.write.mode("overwrite")
       .option("truncate", True)
       .option("batchsize", LOAD_BATCH_SIZE)
       .jdbc(url, table, properties=properties or {}))
