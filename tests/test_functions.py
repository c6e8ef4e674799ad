"""Scalar rules: names, dates, flags, tiers, ratios and calendar parts."""

from datetime import date, datetime

from pyspark.sql import functions as F

from martforge.functions.dates import (age_in_whole_days, calendar_attributes, calendar_parts,
                                       calendar_years_between, parse_iso_date, parse_order_time)
from martforge.functions.flags import (is_on_time, parse_truthy, price_tier, upper_is_true)
from martforge.functions.names import ColumnNameCollision, clean_column_name, clean_column_names
from martforge.functions.values import refund_rate_pct, safe_ratio
from martforge.plans.staging import to_long

import pytest


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_clean_column_name():
    assert clean_column_name("order date (DateOrders)") == "order_date_DateOrders"
    assert clean_column_name("ship date (real)") == "ship_date_real"
    assert clean_column_name("a,b;c=d{e}\tf\ng") == "abcdefg"
    assert clean_column_name("Sales") == "Sales"


def test_clean_column_names_rejects_case_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Order Id` long, `order_id` long")
    with pytest.raises(ColumnNameCollision):
        clean_column_names(df)


def test_parse_order_time(spark):
    df = one_col(spark, ["1/31/2018 22:56", "2/30/2018 22:56", "2021-01-05 19:19:00", "not a date", "", None,
                         " 1/5/2021 5:05"], "string")
    got = [r[0] for r in df.select(parse_order_time(F.col("v"))).collect()]
    assert got == [datetime(2018, 1, 31, 22, 56), None, datetime(2021, 1, 5, 19, 19), None, None, None, None]


def test_parse_iso_date_is_strict(spark):
    df = one_col(spark, ["2021-11-23", "11/23/2021", "", None, "2021-02-30"], "string")
    got = [r[0] for r in df.select(parse_iso_date(F.col("v"))).collect()]
    assert got == [date(2021, 11, 23), None, None, None, None]


def test_calendar_parts_and_weekend(spark):
    df = one_col(spark, [datetime(2018, 1, 13, 10, 0), None], "timestamp_ntz")
    parts = calendar_parts(F.col("v"))
    rows = df.select(*[e.alias(n) for n, e in parts.items()]).collect()
    assert tuple(rows[0]) == (1, 1, 2018, True)
    assert tuple(rows[1]) == (None, None, None, False)


def test_tolerant_integer_cast(spark):
    df = one_col(spark, ["3.0", "3.5", "x", None], "string")
    assert [r[0] for r in df.select(to_long("v")).collect()] == [3, 4, None, None]


def test_price_tier_bounds(spark):
    df = one_col(spark, [49.99, 50.0, 200.0, 200.01, None], "double")
    got = [r[0] for r in df.select(price_tier(F.col("v"))).collect()]
    assert got == ["Budget", "Mid-range", "Mid-range", "Premium", "Premium"]


def test_on_time_flag(spark):
    df = one_col(spark, ["Shipping on time", "Advance shipping", None, "shipping on time"], "string")
    assert [r[0] for r in df.select(is_on_time(F.col("v"))).collect()] == [True, False, False, False]


def test_upper_is_true(spark):
    df = one_col(spark, ["True", "true", "1", None], "string")
    assert [r[0] for r in df.select(upper_is_true(F.col("v"))).collect()] == [True, True, False, False]


def test_parse_truthy(spark):
    df = one_col(spark, ["True", " True", "FALSE", "1", "0", "yes", "", None, "t", "Y", "no"], "string")
    got = [r[0] for r in df.select(parse_truthy(F.col("v"))).collect()]
    assert got == [True, True, False, True, False, True, False, False, True, True, False]


def test_days_to_return_counts_fractions(spark):
    as_of = datetime(2024, 1, 15, 6, 0)
    df = one_col(spark, [date(2024, 1, 10), date(2024, 1, 15), date(2024, 1, 20), None], "date")
    got = [r[0] for r in df.select(age_in_whole_days(F.col("v"), as_of)).collect()]
    assert got == [6, 1, 4, None]


def test_refund_rate_pct(spark):
    df = spark.createDataFrame([(50.0, 200.0), (50.0, 0.0), (50.0, None)], "r double, o double")
    got = [r[0] for r in df.select(refund_rate_pct(F.col("r"), F.col("o"))).collect()]
    assert got == [25.0, None, None]
    assert df.select(safe_ratio(F.col("r"), F.col("o"))).collect()[1][0] is None


def test_years_open_counts_year_boundaries(spark):
    df = one_col(spark, [date(2020, 12, 31), None], "date")
    got = [r[0] for r in df.select(calendar_years_between(F.col("v"), date(2021, 1, 1))).collect()]
    assert got == [1, None]


def test_calendar_attributes(spark):
    df = one_col(spark, [date(2015, 1, 4), date(2016, 1, 1)], "date")
    attrs = calendar_attributes(F.col("v"))
    rows = df.select(*[e.alias(n) for n, e in attrs.items()]).collect()
    assert rows[0]["day_of_week"] == 0 and rows[0]["day_name"] == "Sun" and rows[0]["is_weekend"]
    assert rows[1]["week_of_year"] == 53 and rows[1]["month_name"] == "Jan"
