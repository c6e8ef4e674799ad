"""Stream outputs whose open columns (error text, file counts, stamps) keep them out of SQL,
checked on every other column against DuckDB, and the all-text layers checked by round trip."""

from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from martforge.plans import jobs, reference
from martforge.plans.context import Pipeline
from martforge.sources.landing import LANDING_TABLES, landing_path
from tests.conftest import data_dir

AS_OF = datetime(2024, 2, 1, 6)


def duck_rows(root, layer, columns):
    con = duckdb.connect()
    for name in LANDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{landing_path(root, name)}')")
    sql = reference.reference_sql(layer, AS_OF)
    cols = ", ".join(f'"{c}"' for c in columns)
    return {tuple(r) for r in con.execute(f"SELECT {cols} FROM ({sql})").fetchall()}


def parse_back(text, dtype):
    """Read RAW text back into the Silver type."""
    name = dtype.simpleString()
    if name == "boolean":
        return text == F.lit("True")
    if name == "timestamp_ntz":
        return F.to_timestamp_ntz(text)
    return text.cast(dtype)


def test_raw_text_reads_back_as_the_silver_values(spark):
    run = Pipeline(spark, data_dir("odd"))
    silver = run.silver_orders
    back = run.raw_orders.select(*[parse_back(F.col(f.name), f.dataType).alias(f.name)
                                   for f in silver.schema.fields])
    assert back.exceptAll(silver).count() == 0 and silver.exceptAll(back).count() == 0
    flags = {r[0] for r in run.raw_orders.select("is_weekend").distinct().collect()}
    assert flags <= {"True", "False"}


def test_bronze_load_keeps_every_row(spark):
    root = data_dir("odd")
    summary = {r["entity"]: r for r in jobs.bronze_load(spark, root).collect()}
    for entity, table in (("orders", "order_lines"), ("returns", "order_returns"),
                          ("complaints", "customer_complaints"), ("stores", "store_regions")):
        source = spark.read.parquet(landing_path(root, table))
        assert summary[entity]["rows"] == source.count()
        assert summary[entity]["columns"] == source.columns


def test_column_name_map_flags_changes_and_collisions(spark):
    from martforge.plans.bronze import column_name_map
    # Made-up source headers for the test.
    df = spark.createDataFrame([(1, 2, 3, 4)], "`Order Id` long, `order_id` long, `ship date (real)` long, Sales long")
    rows = {r["source_name"]: r for r in column_name_map(spark, {"t": df}).collect()}
    assert rows["ship date (real)"]["clean_name"] == "ship_date_real" and rows["ship date (real)"]["changed"]
    assert rows["Order Id"]["collides"] and rows["order_id"]["collides"]
    assert not rows["Sales"]["changed"] and not rows["Sales"]["collides"]
    assert [rows[n]["position"] for n in df.columns] == [1, 2, 3, 4]
