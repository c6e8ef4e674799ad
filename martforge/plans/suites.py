"""The landing-data quality suites and the gate that stops a batch when one fails.

Checks use the source column names, before Bronze cleans them, and run on
the landing tables about to be loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from martforge.operators.quality import Check, between, enforce, not_null, run_suite, unique
from martforge.sources.tables import write_overwrite

# Suite name, landing table and checks of each suite.
SUITES: dict[str, tuple[str, list[Check]]] = {
    "orders": ("order_lines", [
        not_null("order_id"), not_null("order_status"), between("sales", 0, 1_000_000)]),
    "returns": ("order_returns", [
        not_null("return_id"), unique("return_id"), between("refund_amount", 0, 500),
        not_null("return_reason")]),
    "complaints": ("customer_complaints", [
        not_null("complaint_id"), unique("complaint_id"), not_null("complaint_type"),
        not_null("resolved")]),
    "stores": ("store_regions", [
        not_null("store_id"), unique("store_id"), not_null("country"), not_null("region")]),
}


def suite_report(suite: str, landing: DataFrame) -> DataFrame:
    """One report row per check of ``suite`` evaluated on its landing table."""
    _, checks = SUITES[suite]
    return run_suite(landing, suite, checks)


def gate_report(landing: dict[str, DataFrame]) -> DataFrame:
    """Union of the four suite reports; ``landing`` maps table name to DataFrame."""
    report = None
    for suite, (table, _rules) in SUITES.items():
        part = suite_report(suite, landing[table])
        report = part if report is None else report.unionByName(part)
    return report


def run_gate(landing: dict[str, DataFrame], report_path: str, enforcing: bool = True) -> DataFrame:
    """Evaluate every suite, record the report at ``report_path`` and return it.

    When ``enforcing``, one error names all failed suites; the report is recorded by then.
    """
    report = gate_report(landing)
    write_overwrite(report, report_path)
    recorded = report.sparkSession.read.parquet(report_path)
    return enforce(recorded) if enforcing else recorded
