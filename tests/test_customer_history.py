"""Orders against customer history, incremental totals, and distinct customers of any period."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime

import pytest

from martforge.plans import jobs, reach
from martforge.plans.customer_totals import apply_batch, current_totals, totals_by_batch
from martforge.plans.marts import orders_with_customer_at_order_time
from martforge.sources.landing import read_landing
from tests.conftest import data_dir

ORDERS = "order_id string, customer_id string, order_date timestamp_ntz, order_value_usd double"
VERSIONS = ("customer_id string, customer_segment string, city string, state string, country string, "
            "valid_from timestamp_ntz, valid_to timestamp_ntz")


@pytest.mark.parametrize("hot", [[], ["a"]])
def test_order_meets_the_version_of_its_time(spark, hot):
    change, second = datetime(2022, 1, 1), datetime(2023, 1, 1)
    versions = [("a", "s", "old", "x", "y", change, second), ("a", "s", "new", "x", "y", second, None),
                ("b", "s", "closed", "x", "y", change, second), (None, "s", "nobody", "x", "y", change, None)]
    orders = [("1", "a", datetime(2020, 5, 5)), ("2", "a", change), ("3", "a", datetime(2022, 12, 31, 23, 59)),
              ("4", "a", second), ("5", "a", None), ("6", "b", second), ("7", None, second), ("8", "c", second),
              (None, "a", second)]
    found = orders_with_customer_at_order_time(
        spark.createDataFrame([(*order, 1.0) for order in orders], ORDERS), spark.createDataFrame(versions, VERSIONS), hot)
    assert found.columns == ["order_id", "customer_id", "order_date", "order_value_usd", "customer_segment", "city",
                             "state", "country", "valid_from"]
    assert {row.order_id: (row.city, row.valid_from) for row in found.collect()} == {
        "1": ("old", change), "2": ("old", change), "3": ("old", change), "4": ("new", second), "5": (None, None),
        "6": (None, None), "7": (None, None), "8": (None, None), None: ("new", second)}


def test_totals_follow_replaced_first_lines(spark, tmp_path):
    schema = "order_id long, source_line long, order_customer_id long, order_value_usd double, order_date timestamp_ntz"
    day = [datetime(2023, 1, number) for number in range(1, 9)]
    batches = [
        [(1, 50, 7, 10.0, day[1]), (2, 51, 7, 5.0, day[4]), (3, 52, 8, 1.0, None), (None, 53, 9, 2.0, day[0])],
        [(1, 60, 7, 99.0, day[7]), (4, 61, 7, None, day[2])],  # a later line of order 1 changes nothing
        [(2, 40, 8, 6.0, day[5]), (3, 41, None, 1.0, day[3]), (None, 42, 9, 4.0, day[6])],
    ]
    for _ in range(2):  # a batch that comes again changes nothing
        for number, rows in enumerate(batches, 1):
            apply_batch(spark, str(tmp_path), number, spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, totals_by_batch(spark, str(tmp_path)).collect())) == [
        (1, "7", 2, 15.0, 7.5, day[1], day[4]), (1, "8", 1, 1.0, 1.0, None, None), (1, "9", 0, 2.0, 2.0, day[0], day[0]),
        (2, "7", 3, 15.0, 7.5, day[1], day[4]),
        (3, "7", 2, 10.0, 10.0, day[1], day[2]), (3, "8", 1, 6.0, 6.0, day[5], day[5]),
        (3, "9", 0, 4.0, 4.0, day[6], day[6])]
    assert {row.customer_id: row.total_orders for row in current_totals(spark, str(tmp_path)).collect()} == {
        "7": 2, "8": 1, "9": 0}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customers_of_every_span_of_months(spark, scale):
    lines = read_landing(spark, data_dir(scale), "order_lines")
    sketches = reach.daily_customer_sketches(lines)
    assert sketches.selectExpr("max(length(customers))").first()[0] <= 20_000
    by_month: dict = defaultdict(set)
    days = lines.selectExpr("order_customer_id", "order_date_dateorders").where("order_customer_id is not null")
    day = reach.F.to_date(reach.parse_order_time(reach.F.col("order_date_dateorders"))).alias("day")
    for row in days.select("order_customer_id", day).where("day is not null").distinct().collect():
        by_month[row.day.replace(day=1)].add(row.order_customer_id)
    months = sorted(by_month)
    exact = {(first, last): len(set().union(*(by_month[month] for month in months if first <= month <= last)))
             for first in months for last in months if first <= last}
    found = {(row.first_month, row.last_month): row.customers for row in jobs.customers_in_any_period(spark, data_dir(scale)).collect()}
    assert found.keys() == exact.keys()
    for span, count in exact.items():
        assert found[span] == count if count < 100 else abs(found[span] - count) <= 0.05 * count
    whole = reach.customers_between(sketches, date(1900, 1, 1), date(2100, 1, 1))
    assert abs(whole - exact[months[0], months[-1]]) <= 0.05 * whole
