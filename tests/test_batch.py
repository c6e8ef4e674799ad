"""The nightly batch: the gate stops it; report-only publishes every table idempotently."""

import os
import tempfile
from datetime import datetime

import pytest

from martforge.operators.quality import QualityGateFailed
from martforge.plans.batch import run_nightly_batch
from martforge.plans.context import Pipeline
from martforge.plans import risk_model
from martforge.plans.suites import SUITES, run_gate
from martforge.sources.landing import read_landing
from tests.conftest import data_dir

AS_OF = datetime(2024, 2, 1, 6, 0)


def test_failed_gate_names_all_suites_and_writes_nothing(spark):
    warehouse = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(QualityGateFailed) as err:
        run_nightly_batch(spark, data_dir("sf0.01"), warehouse, AS_OF)
    assert sorted(err.value.failed) == ["complaints", "orders", "returns", "stores"]
    assert sorted(os.listdir(warehouse)) == ["quality_report"]


@pytest.mark.parametrize("enforcing", [True, False])
def test_gate_records_its_report_in_both_modes(spark, enforcing):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "report")
    landing = {table: read_landing(spark, data_dir("sf0.001"), table) for table, _checks in SUITES.values()}
    if enforcing:
        with pytest.raises(QualityGateFailed):
            run_gate(landing, path)
    else:
        assert run_gate(landing, path, enforcing=False).count() == 15
    assert spark.read.parquet(path).count() == 15


def test_report_only_run_publishes_and_rerun_changes_nothing(spark):
    warehouse = tempfile.mkdtemp(prefix="run-")
    first = {r["table_name"]: r["rows"] for r in
             run_nightly_batch(spark, data_dir("sf0.01"), warehouse, AS_OF, enforce_gate=False).collect()}
    run = Pipeline(spark, data_dir("sf0.01"), AS_OF)
    assert first["fct_orders"] == run.fct_orders.count()
    assert first["dim_dates"] == 3650
    assert first["stg_orders"] == run.silver_orders.count()
    second = {r["table_name"]: r["rows"] for r in
              run_nightly_batch(spark, data_dir("sf0.01"), warehouse, AS_OF, enforce_gate=False).collect()}
    assert first == second
    versions = [n for n in os.listdir(os.path.join(warehouse, "snapshots", "customer_snapshot")) if n.startswith("v=")]
    assert len(versions) == 1


def test_risk_model_scores_held_out_orders(spark):
    silver = Pipeline(spark, data_dir("sf0.01"), AS_OF).silver_orders
    scored = risk_model.late_delivery_risk(silver, os.path.join(tempfile.mkdtemp(prefix="run-"), "model"))
    stats = risk_model.holdout_accuracy(scored).first()
    assert stats["scored"] > 0
    assert stats["accuracy"] >= stats["majority_rate"] - 0.02
    bad = scored.where("late_probability < 0 OR late_probability > 1").count()
    assert bad == 0


def test_reports_from_the_published_warehouse_equal_the_direct_jobs(spark):
    from martforge.plans import jobs
    from martforge.plans.batch import publish_reports
    root = data_dir("sf0.01")
    warehouse = tempfile.mkdtemp(prefix="run-")
    run_nightly_batch(spark, root, warehouse, AS_OF, enforce_gate=False)
    published = {r["table_name"]: r["rows"] for r in publish_reports(spark, root, warehouse, AS_OF).collect()}
    assert len(published) == 24
    for name in ("daily_global_sales", "rfm_scores", "customer_address_changes", "orphan_returns"):
        direct = getattr(jobs, name)(spark, root)
        stored = spark.read.parquet(os.path.join(warehouse, "reports", name))
        assert published[name] == direct.count()
        assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0
