"""Landing CSV round trips, rate documents and layer table reads."""

import os
import tempfile
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.plans.batch import fx_rates_ingest, landing_extract, read_daily_documents
from martforge.schemas import ORDER_RETURNS
from martforge.sources import csv
from martforge.sources.csv import NULL_MARKERS, read_csv, write_csv
from martforge.sources.fx import filtered_documents, run_day_rates, write_daily_documents
from martforge.sources.tables import EmptyLocation, read_table
from tests.conftest import data_dir

# Made-up rows for the test: quotes, commas, spaces, accents, empty text and NULLs.
ODD_RETURNS = [
    (1, "RET00000000001", ' 12 ', date(2024, 1, 2), 'said "broken", twice', Decimal("10.50")),
    (2, "RET00000000002", "", None, "Zoë's mind", Decimal("-3.00")),
    (3, "RET00000000003", None, date(2023, 12, 31), None, None),
    (4, "RET00000000004", "NA", date(2023, 1, 1), "line\nbreak", Decimal("0.00")),
]


def test_csv_round_trip_keeps_nulls_empty_text_and_spaces(spark):
    df = spark.createDataFrame(ODD_RETURNS, ORDER_RETURNS)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "returns")
    assert write_csv(df, path)
    back = read_csv(spark, path, ORDER_RETURNS)
    assert sorted(tuple(r) for r in back.collect()) == sorted(ODD_RETURNS)


def test_csv_of_one_large_task_is_several_files(spark, monkeypatch):
    monkeypatch.setattr(csv, "MOST_ROWS_PER_FILE", 3)
    df = spark.createDataFrame(ODD_RETURNS * 2, ORDER_RETURNS).coalesce(1)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "returns")
    assert write_csv(df, path) == 8
    back = read_csv(spark, path, ORDER_RETURNS)
    assert len(back.inputFiles()) == 3
    assert sorted(map(tuple, back.collect()), key=lambda row: row[0]) == sorted(ODD_RETURNS * 2, key=lambda row: row[0])


def test_csv_null_markers_and_failfast(spark):
    df = spark.createDataFrame(ODD_RETURNS, ORDER_RETURNS)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "returns")
    write_csv(df, path)
    back = {r["source_line"]: r for r in read_csv(spark, path, ORDER_RETURNS, null_markers=NULL_MARKERS).collect()}
    assert back[4]["order_id"] is None and back[2]["order_id"] == ""
    bad_schema = ORDER_RETURNS.fromJson(ORDER_RETURNS.jsonValue())
    bad_schema.fields[2].dataType = ORDER_RETURNS.fields[0].dataType  # order_id declared as a number
    with pytest.raises(Exception):
        read_csv(spark, path, bad_schema).collect()


def test_empty_extract_keeps_previous_files(spark):
    df = spark.createDataFrame(ODD_RETURNS, ORDER_RETURNS)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "returns")
    write_csv(df, path)
    assert not write_csv(df.limit(0), path)
    assert read_csv(spark, path, ORDER_RETURNS).count() == len(ODD_RETURNS)


def test_landing_extract_reads_back_exactly(spark):
    target = tempfile.mkdtemp(prefix="run-")
    root = data_dir("sf0.01")
    summary = {r["entity"]: r["rows"] for r in landing_extract(spark, root, target).collect()}
    source = spark.read.parquet(f"{root}/order_returns.parquet")
    assert summary["returns"] == source.count()
    back = read_csv(spark, f"{target}/returns", ORDER_RETURNS)
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_run_day_rates_fall_back_per_currency(spark):
    fx = spark.read.parquet(f"{data_dir('sf0.01')}/fx_rate_docs.parquet")
    partial = run_day_rates(fx, date(2024, 1, 31)).first()
    assert partial["fallback_eur"] and partial["rate_eur"] == 0.92 and not partial["fallback_gbp"]
    missing = run_day_rates(fx, date(2024, 2, 2)).first()
    assert (missing["rate_usd"], missing["rate_gbp"], missing["rate_eur"]) == (1.0, 0.79, 0.92)


def test_filtered_documents_keep_only_tracked_currencies(spark):
    fx = spark.read.parquet(f"{data_dir('sf0.01')}/fx_rate_docs.parquet")
    docs = filtered_documents(fx)
    keys = {k for r in docs.select(F.explode(F.map_keys("rates"))).distinct().collect() for k in r}
    assert keys <= {"USD", "GBP", "EUR", "CAD", "AUD", "NGN", "JPY", "ZAR"}
    day = docs.where(F.col("run_date") == F.lit(date(2024, 2, 1))).first()
    assert "CHF" not in day["rates"] and day["rates"]["EUR"] > 0


def test_daily_documents_rerun_replaces_only_its_day(spark):
    fx = spark.read.parquet(f"{data_dir('sf0.01')}/fx_rate_docs.parquet")
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "rates")
    first = fx_rates_ingest(spark, fx, target)
    days = first.count()
    one_day = filtered_documents(fx).where(F.col("run_date") == F.lit(date(2024, 2, 1)))
    write_daily_documents(one_day, target)
    again = read_daily_documents(spark, target)
    assert again.count() == days
    assert again.groupBy("run_date").count().where("count > 1").count() == 0


def test_read_table_rejects_empty_location(spark):
    empty = tempfile.mkdtemp(prefix="run-")
    with pytest.raises(EmptyLocation):
        read_table(spark, empty)


def test_stored_rates_fall_back_when_the_day_or_store_is_missing(spark):
    fx = spark.read.parquet(f"{data_dir('sf0.01')}/fx_rate_docs.parquet")
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), "rates")
    write_daily_documents(filtered_documents(fx), target)
    from martforge.sources.fx import stored_run_day_rates
    stored = stored_run_day_rates(spark, target, date(2024, 2, 1)).first()
    direct = run_day_rates(fx, date(2024, 2, 1)).first()
    assert stored["rate_eur"] == direct["rate_eur"] and not stored["fallback_eur"]
    missing = stored_run_day_rates(spark, os.path.join(target, "absent"), date(2024, 2, 1)).first()
    assert (missing["rate_usd"], missing["rate_gbp"], missing["rate_eur"]) == (1.0, 0.79, 0.92)
