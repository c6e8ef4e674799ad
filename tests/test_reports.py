"""Reports and layers on small hand-worked tables."""

import math
import tempfile
from datetime import datetime

import pytest

from martforge.functions.dates import parse_order_time
from martforge.plans import audits, batch, jobs, reports


def test_equal_customers_share_rfm_scores(spark):
    rows = [(i, datetime(2024, 1, 1 + i // 2), value) for i, value in enumerate([0.1, 0.1, 0.3, None, 0.5])]
    orders = spark.createDataFrame(
        [(source, *row) for source, row in enumerate(rows)],
        "source_line long, order_customer_id long, order_date timestamp_ntz, order_value_usd double")
    found = {r["customer_id"]: tuple(r)[4:] for r in reports.rfm_scores(orders, datetime(2024, 2, 1, 6)).collect()}
    assert found == {0: (1, 1, 2), 1: (1, 1, 2), 2: (3, 1, 4), 3: (3, 1, 1), 4: (5, 1, 5)}


def test_a_missing_count_is_no_score(spark):
    frame = spark.createDataFrame([(None, 10), (9, 10), (0, 10)], "worse long, n long")
    assert [r[0] for r in frame.select(reports._score(frame["worse"], frame["n"])).collect()] == [None, 5, 1]


def test_returned_orders_count_without_refunds(spark):
    orders = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a")], "order_id long, category_name string")
    returns = spark.createDataFrame([("1", None), ("2", 5.0), ("2", 1.0), (None, 9.0)], "order_id string, refund_amount double")
    row = reports.category_return_rate(orders, returns).first()
    assert (row["orders"], row["returned_orders"], row["refund_total"]) == (3, 2, 6.0)


def test_nan_and_null_differ_in_bronze_and_its_audit(spark):
    landing = tempfile.mkdtemp(prefix="run-")
    rows = [(1, 7, 7, math.nan), (2, 7, 7, None), (3, 7, 7, math.nan)]
    lines = spark.createDataFrame(rows, "source_line long, order_id long, order_item_id long, sales double")
    for _, table in batch.BRONZE_ENTITIES:
        lines.write.parquet(f"{landing}/{table}.parquet")
    batch.bronze_tables(spark, landing, f"{landing}/warehouse")
    sales = [r["sales"] for r in spark.read.parquet(f"{landing}/warehouse/bronze/orders").orderBy("source_line").collect()]
    assert math.isnan(sales[0]) and sales[1] is None and math.isnan(sales[2])
    assert [tuple(r) for r in audits.duplicate_export_lines(lines).collect()] == [(1, 3, 1, 7, 7)]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_order_times_ignore_the_session_zone(spark, zone):
    # In New York the clock skipped the first of these times.
    frame = spark.createDataFrame([("3/14/2021 2:30",), ("2021-11-07 01:30:05",), ("2/30/2021 1:00",), ("x",), (None,)], "t string")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = [r[0] for r in frame.select(parse_order_time(frame["t"])).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [datetime(2021, 3, 14, 2, 30), datetime(2021, 11, 7, 1, 30, 5), None, None, None]


def test_a_silver_job_leaves_one_copy_of_its_table(spark, sf001):
    first = jobs.silver_stores(spark, sf001).count()
    assert jobs.silver_stores(spark, sf001).count() == first
