"""Data-quality expectations evaluated as Spark aggregates.

A suite is a list of checks over one table. ``not_null`` and ``between``
checks of a suite are computed together in one aggregate pass; ``unique``
checks need a grouping by the checked column. The report has one row per
check, and a suite passes only when every check has zero unexpected rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F, types as T

from martforge.operators.joins import left_join_outside_nulls

REPORT_SCHEMA = T.StructType([
    T.StructField("suite", T.StringType(), False),
    T.StructField("expectation", T.StringType(), False),
    T.StructField("column", T.StringType(), False),
    T.StructField("element_count", T.LongType(), False),
    T.StructField("unexpected_count", T.LongType(), False),
    T.StructField("success", T.BooleanType(), False),
])


@dataclass(frozen=True)
class Check:
    expectation: str  # not_null, between or unique
    column: str
    min_value: float | None = None
    max_value: float | None = None


def not_null(column: str) -> Check:
    return Check("not_null", column)


def between(column: str, lo: float, hi: float) -> Check:
    return Check("between", column, lo, hi)


def unique(column: str) -> Check:
    return Check("unique", column)


class QualityGateFailed(RuntimeError):
    """One or more suites failed; the message names every failed suite."""

    def __init__(self, failed: list[str], report: DataFrame | None = None):
        super().__init__("data quality suites failed: " + ", ".join(failed))
        self.failed = failed
        self.report = report


def _is_missing(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _is_out_of_range(col: Column, dtype: T.DataType, lo: float, hi: float) -> Column:
    present = col.isNotNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        present = present & ~F.isnan(col)
    return present & ~col.between(F.lit(lo), F.lit(hi))


def run_suite(df: DataFrame, suite: str, checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df`` and return one report row per check.

    The table is read once for the whole suite: not-null and range counts are
    carried as partial counts through the grouping that the first uniqueness
    check needs (or through one global aggregate when there is none), and the
    totals are unpivoted into report rows. Further uniqueness checks, if any,
    each need their own grouping.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    counted = [c for c in checks if c.expectation in ("not_null", "between")]
    uniques = [c for c in checks if c.expectation == "unique"]
    bad = []
    for check in counted:
        col = F.col(f"`{check.column}`")
        dtype = types[check.column]
        if check.expectation == "not_null":
            bad.append(_is_missing(col, dtype))
        else:
            bad.append(_is_out_of_range(col, dtype, check.min_value, check.max_value))

    if uniques:
        first = F.col(f"`{uniques[0].column}`")
        per_value = df.groupBy(first.alias("__v")).agg(
            F.count(F.lit(1)).alias("__n"), *[F.count_if(b).alias(f"__c{i}") for i, b in enumerate(bad)])
        totals = per_value.agg(
            F.sum("__n").alias("element_count"),
            *[F.sum(f"__c{i}").alias(f"c{i}") for i in range(len(bad))],
            F.sum(F.when(F.col("__v").isNotNull() & (F.col("__n") > 1), F.col("__n"))).alias("u0"))
    else:
        totals = df.agg(F.count(F.lit(1)).alias("element_count"),
                        *[F.count_if(b).alias(f"c{i}") for i, b in enumerate(bad)])
    entries = [(c.expectation, c.column, f"c{i}") for i, c in enumerate(counted)]
    if uniques:
        entries.append(("unique", uniques[0].column, "u0"))
    report = totals.select(F.explode(F.array(*[
        F.struct(F.lit(exp).alias("expectation"), F.lit(column).alias("column"),
                 F.col("element_count").alias("element_count"),
                 F.coalesce(F.col(count), F.lit(0)).alias("unexpected_count"))
        for exp, column, count in entries])).alias("__r")).select("__r.*")
    for check in uniques[1:]:
        col = F.col(f"`{check.column}`")
        grouped = df.groupBy(col.alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
        report = report.unionByName(grouped.agg(
            F.lit("unique").alias("expectation"), F.lit(check.column).alias("column"),
            F.sum("__n").alias("element_count"),
            F.coalesce(F.sum(F.when(F.col("__v").isNotNull() & (F.col("__n") > 1), F.col("__n"))),
                       F.lit(0)).alias("unexpected_count")))
    return report.select(
        F.lit(suite).alias("suite"),
        "expectation",
        "column",
        F.coalesce(F.col("element_count"), F.lit(0)).cast("long").alias("element_count"),
        F.col("unexpected_count").cast("long").alias("unexpected_count"),
        (F.col("unexpected_count") == 0).alias("success"))


def with_failures(df: DataFrame, checks: list[Check], position: str) -> DataFrame:
    """``df`` plus ``failed``: the checks each row fails, as sorted ``column expectation`` texts.

    ``unique`` fails only the rows behind the first good one: a row passes when no
    row of the same value with a smaller ``position`` passes all other checks. NULLs
    are not compared. Only values that occur more than once enter the join, so a
    table of mostly unique ids moves little.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    failures = []
    for check in (c for c in checks if c.expectation != "unique"):
        col, dtype = F.col(f"`{check.column}`"), types[check.column]
        bad = (_is_missing(col, dtype) if check.expectation == "not_null"
               else _is_out_of_range(col, dtype, check.min_value, check.max_value))
        failures.append(F.when(bad, F.lit(f"{check.column} {check.expectation}")))
    marked = df.withColumn("failed", F.array_compact(F.array(*failures)))
    good = F.size("failed") == 0
    repeats = []
    for i, check in enumerate(c for c in checks if c.expectation == "unique"):
        col, value, first = F.col(f"`{check.column}`"), f"__value{i}", f"__first{i}"
        firsts = (marked.withColumn("__good", good).where(col.isNotNull()).groupBy(col.alias(value))
                  .agg(F.count(F.lit(1)).alias("__n"), F.min(F.when(F.col("__good"), F.col(position))).alias(first))
                  .where(F.col("__n") > 1).drop("__n"))
        repeats.append((F.col(first) < F.col(position), f"{check.column} unique", value, first))
        marked = left_join_outside_nulls(marked, firsts, col, col == F.col(value))
    extra = F.array_compact(F.array(*[F.when(late, F.lit(name)) for late, name, _, _ in repeats])) if repeats else None
    failed = F.concat("failed", extra) if repeats else F.col("failed")
    return marked.select(*[F.col(f"`{c}`") for c in df.columns], F.array_sort(failed).alias("failed"))


def failed_suites(report: DataFrame) -> list[str]:
    """Names of suites with a failing check; collects at most one row per suite."""
    rows = (report.groupBy("suite")
                  .agg(F.bool_and("success").alias("passed"))
                  .where(~F.col("passed"))
                  .orderBy("suite")
                  .collect())
    return [r["suite"] for r in rows]


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``QualityGateFailed`` naming every failed suite; return the report otherwise."""
    failed = failed_suites(report)
    if failed:
        raise QualityGateFailed(failed, report)
    return report
