"""Physical plans: no Python evaluation anywhere, rates broadcast, filters at the scan."""

import contextlib
import io

import pytest

from martforge.plans import jobs
from martforge.plans.context import Pipeline
from tests.conftest import data_dir

PLAN_JOBS = [
    "silver_orders", "stg_orders", "dim_customers", "fct_orders", "fct_returns", "daily_global_sales",
    "region_monthly_performance", "revenue_rollup", "top_customers_by_market", "customer_cohort_retention",
    "repeat_purchase_gaps", "rfm_scores", "approx_distinct_customers_daily", "approx_delay_quantiles",
    "duplicate_export_lines", "line_grain_revenue", "customer_address_changes", "canada_delivery_delays",
    "orphan_returns", "complaining_customer_value", "quality_report", "dedup_row_audit",
]


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_evaluation(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_run_day_rates_are_broadcast_and_pruned(spark):
    plan = physical_plan(Pipeline(spark, data_dir("sf0.01")).silver_orders)
    assert "BroadcastNestedLoopJoin" in plan and "BroadcastExchange" in plan
    assert "WindowGroupLimit" in plan


def test_selective_filter_reaches_the_scan(spark):
    plan = physical_plan(jobs.canada_delivery_delays(spark, data_dir("sf0.01")))
    assert "(order_country#" in plan and "= Canada)" in plan
    assert "PushedFilters: [IsNotNull(order_country), EqualTo(order_country,Canada)]" in plan or \
        "EqualTo(order_country,Canada)" in plan
