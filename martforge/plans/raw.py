"""RAW layer: all-text copies of the Silver tables for the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, types as T

from martforge.functions.text import stringify_columns
from martforge.phases import run_phase
from martforge.sources.tables import read_table, write_counted

log = logging.getLogger(__name__)

# Silver entity and the RAW table it is copied into.
RAW_TABLES = (
    ("orders", "RAW_ORDERS"),
    ("returns", "RAW_RETURNS"),
    ("complaints", "RAW_COMPLAINTS"),
    ("stores", "RAW_STORE_REGIONS"),
)


def raw_copy(silver: DataFrame) -> DataFrame:
    """Every column as text under its Silver name; NULL stays NULL."""
    return stringify_columns(silver)


def load_raw_tables(spark: SparkSession, silver_root: str, raw_root: str,
                    fmt: str = "parquet") -> DataFrame:
    """Copy each Silver table into its RAW table, replacing its contents.

    A Silver location without files is an error; an empty Silver table is
    loaded (as zero rows) with a warning. The file-backed RAW table is
    created by the write if absent and replaced in full, which is the
    truncate-and-load of a warehouse table; ``sources.jdbc.truncate_load``
    does the same against a database. Returns (table_name, rows) per table.
    """
    silvers = {table: read_table(spark, f"{silver_root}/{entity}", fmt) for entity, table in RAW_TABLES}
    counts = run_phase({table: (lambda s=silver, t=table: write_counted(raw_copy(s), f"{raw_root}/{t}", fmt))
                        for table, silver in silvers.items()})
    results = []
    for _entity, table in RAW_TABLES:
        if counts[table] == 0:
            log.warning("RAW table %s was loaded with zero rows", table)
        results.append((table, counts[table]))
    schema = T.StructType([T.StructField("table_name", T.StringType(), False),
                           T.StructField("rows", T.LongType(), False)])
    return spark.createDataFrame(results, schema)
