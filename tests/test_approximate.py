"""Approximate reports checked against exact answers computed by brute force."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from martforge.plans import jobs
from martforge.plans.context import Pipeline
from martforge.functions.dates import parse_order_time
from tests.conftest import data_dir


def test_delay_quantiles_are_within_rank_tolerance(spark):
    root = data_dir("sf0.01")
    result = {r["shipping_mode"]: r for r in jobs.approx_delay_quantiles(spark, root).collect()}
    delays = defaultdict(list)
    for r in Pipeline(spark, root).stg_shipping.where(F.col("shipping_delay_days").isNotNull()).collect():
        delays[r["shipping_mode"]].append(r["shipping_delay_days"])
    assert set(result) == set(delays)
    for mode, values in delays.items():
        values.sort()
        n = len(values)
        assert result[mode]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            got = result[mode][col]
            assert got in values
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(rk - exact_rank) for rk in ranks) <= 0.01 * n + 1e-9


def test_distinct_customers_daily_within_five_percent(spark):
    root = data_dir("sf0.1")
    result = {r["order_day"]: r["customers"] for r in jobs.approx_distinct_customers_daily(spark, root).collect()}
    lines = spark.read.parquet(f"{root}/order_lines.parquet")
    exact = {r["d"]: r["n"] for r in
             lines.select(F.to_date(parse_order_time(F.col("order_date_dateorders"))).alias("d"),
                          "order_customer_id")
             .where(F.col("d").isNotNull())
             .groupBy("d").agg(F.countDistinct("order_customer_id").alias("n")).collect()}
    assert set(result) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert result[day] == n
        else:
            assert abs(result[day] - n) <= 0.05 * n
