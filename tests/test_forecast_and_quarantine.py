"""The demand forecast against a naive one, and clean landing rows against the quality suites."""

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from martforge.plans import jobs, quarantine
from martforge.plans.forecast import demand_forecast
from martforge.plans.suites import SUITES, suite_report
from martforge.sources.landing import landing_path, read_exported, read_landing
from tests.conftest import data_dir

START = date(2023, 11, 6)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_repeating_the_last_week(spark, scale):
    lines = read_landing(spark, data_dir(scale), "order_lines")
    found = jobs.demand_forecast(spark, data_dir(scale)).cache()
    last = demand_forecast(lines, date(2023, 10, 30), 1).select("category_name", F.col("actual_units").alias("naive"))
    scored = found.join(last, "category_name", "left").agg(
        F.avg((F.col("forecast_units") - F.col("actual_units")) ** 2).alias("ours"),
        F.avg((F.coalesce("naive", F.lit(0)) - F.col("actual_units")) ** 2).alias("naive")).first()
    assert scored["ours"] <= scored["naive"]
    assert found.count() == 8 * found.select("category_name").distinct().count() > 0


def test_forecast_reads_only_earlier_lines(spark):
    rows = [(i, i, "a", 2, f"10/{day}/2023 9:00") for i, day in enumerate([3, 10, 17, 24, 31])]
    rows += [(5, 4, "a", 50, "10/31/2023 9:00"), (6, None, "b", 3, "1/5/2023 9:00")]
    schema = "source_line long, order_item_id long, category_name string, order_item_quantity long, order_date_dateorders string"
    later = [(7, 7, "a", 900, "11/7/2023 9:00"), (8, 8, "c", 1, "11/7/2023 9:00")]
    alone, both = (demand_forecast(spark.createDataFrame(r, schema), START, 2).orderBy("category_name", "week_start").collect()
                   for r in (rows, rows + later))
    assert [tuple(r)[:3] for r in alone] == [tuple(r)[:3] for r in both]
    assert [tuple(r) for r in both] == [("a", date(2023, 11, 6), 2.0, 900), ("a", date(2023, 11, 13), 2.0, 0),
                                        ("b", date(2023, 11, 6), 0.0, 0), ("b", date(2023, 11, 13), 0.0, 0)]


def test_clean_rows_pass_their_suites(spark):
    root = tempfile.mkdtemp(prefix="run-")
    rejected = quarantine.split_landing(spark, data_dir("odd"), root)
    for entity, (table, _) in SUITES.items():
        clean, source = read_exported(spark, f"{root}/clean", table), read_exported(spark, data_dir("odd"), table)
        assert suite_report(entity, clean).where(~F.col("success")).count() == 0
        aside = spark.read.parquet(landing_path(f"{root}/quarantine", table)).drop("failed")
        assert clean.columns == source.columns and clean.unionAll(aside).exceptAll(source).count() == 0
        assert clean.count() + rejected.where(F.col("entity") == entity).count() == source.count()
