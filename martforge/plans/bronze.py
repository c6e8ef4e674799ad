"""Bronze layer: landing tables with cleaned column names, every row kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from martforge.functions.names import clean_column_name, clean_column_names, collisions
from martforge.phases import run_phase
from martforge.sources.tables import write_counted

# Entity name and landing table of each Bronze table.
BRONZE_ENTITIES = (
    ("orders", "order_lines"),
    ("returns", "order_returns"),
    ("complaints", "customer_complaints"),
    ("stores", "store_regions"),
)


def bronze(landing: DataFrame) -> DataFrame:
    """The landing rows unchanged under cleaned column names."""
    return clean_column_names(landing)


def write_bronze(tables: dict[str, DataFrame], root: str) -> list[tuple[str, int, list[str]]]:
    """Write each entity's Bronze table under ``root``, replacing earlier ones.

    Returns (entity, rows written, cleaned column names) per entity; rows are
    counted while they are written.
    """
    cleaned = {entity: bronze(landing) for entity, landing in tables.items()}
    rows = run_phase({entity: (lambda t=table, e=entity: write_counted(t, f"{root}/{e}"))
                      for entity, table in cleaned.items()})
    return [(entity, rows[entity], table.columns) for entity, table in cleaned.items()]


def load_summary(spark: SparkSession, written: list[tuple[str, int, list[str]]]) -> DataFrame:
    schema = T.StructType([
        T.StructField("entity", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("columns", T.ArrayType(T.StringType(), False), False),
    ])
    return spark.createDataFrame(written, schema)


def column_name_map(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per landing column: position, source and cleaned name, changed and collides flags."""
    rows = []
    for table_name, df in tables.items():
        clash = {n.lower() for n in collisions(df.columns)}
        for pos, name in enumerate(df.columns, start=1):
            clean = clean_column_name(name)
            rows.append((table_name, pos, name, clean, clean != name, clean.lower() in clash))
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("position", T.LongType(), False),
        T.StructField("source_name", T.StringType(), False),
        T.StructField("clean_name", T.StringType(), False),
        T.StructField("changed", T.BooleanType(), False),
        T.StructField("collides", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)
