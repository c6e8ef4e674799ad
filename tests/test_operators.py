"""Operators: ordered dedup, quality checks, Type 2 history, keyed insert, ordering helpers."""

from datetime import datetime

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from martforge.operators.dedup import keep_first
from martforge.operators.history import StaleRunTime, insert_if_absent, scd2_apply
from martforge.operators.quality import QualityGateFailed, between, enforce, not_null, run_suite, unique
from martforge.operators.ranking import count_strictly_below
from martforge.operators.sequence import with_previous


def test_keep_first_groups_null_keys(spark):
    df = spark.createDataFrame([(None, "a", 1), (None, "b", 2), (1, "c", 3), (1, "d", 4)],
                               "k long, v string, pos long")
    got = sorted(r["v"] for r in keep_first(df, ["k"], ["pos"]).collect())
    assert got == ["a", "c"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 9)), min_size=1, max_size=40))
def test_keep_first_matches_brute_force_and_ignores_partitioning(spark, rows):
    data = [(k, v, i) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, v long, pos long")
    expected = {}
    for k, v, i in data:
        expected.setdefault(k, (v, i))
    for parts in (1, 3):
        got = {r["k"]: (r["v"], r["pos"]) for r in keep_first(df.repartition(parts), ["k"], ["pos"]).collect()}
        assert got == expected
    twice = keep_first(keep_first(df, ["k"], ["pos"]), ["k"], ["pos"])
    assert twice.count() == len(expected)


def test_between_and_unique_counts(spark):
    df = spark.createDataFrame([(0.0, "a"), (500.0, "a"), (500.01, "b"), (None, None), (float("nan"), None)],
                               "x double, k string")
    report = {(r["expectation"], r["column"]): r for r in
              run_suite(df, "s", [between("x", 0, 500), unique("k"), not_null("x")]).collect()}
    assert report[("between", "x")]["unexpected_count"] == 1
    assert report[("unique", "k")]["unexpected_count"] == 2
    assert report[("not_null", "x")]["unexpected_count"] == 2
    assert report[("between", "x")]["element_count"] == 5


def test_enforce_names_every_failed_suite(spark):
    df = spark.createDataFrame([(None,)], "x string")
    report = run_suite(df, "alpha", [not_null("x")]).unionByName(run_suite(df, "beta", [not_null("x")]))
    with pytest.raises(QualityGateFailed) as err:
        enforce(report)
    assert err.value.failed == ["alpha", "beta"]


CUSTOMER = "id string, city string, email string"


def test_scd2_runs(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    run1 = spark.createDataFrame([("1", None, "a@x"), ("2", "Rome", "b@x"), ("3", "Oslo", "c@x")], CUSTOMER)
    snap1 = scd2_apply(None, run1, "id", ["city"], t1).checkpoint()
    # City set from NULL, only email changed, key 3 vanished, key 4 new.
    run2 = spark.createDataFrame([("1", "Lima", "a@x"), ("2", "Rome", "new@x"), ("4", "Kyiv", "d@x")], CUSTOMER)
    snap2 = scd2_apply(snap1, run2, "id", ["city"], t2).checkpoint()
    rows = {(r["id"], r["valid_from"]): r for r in snap2.collect()}
    assert len(rows) == 5
    assert rows[("1", t1)]["valid_to"] == t2 and rows[("1", t2)]["valid_to"] is None
    assert rows[("2", t1)]["valid_to"] is None and rows[("2", t1)]["email"] == "b@x"
    assert rows[("3", t1)]["valid_to"] is None
    assert rows[("4", t2)]["updated_at"] == t2
    open_per_key = snap2.where(F.col("valid_to").isNull()).groupBy("id").count()
    assert open_per_key.where("count != 1").count() == 0
    assert snap2.select("scd_id").distinct().count() == 5
    with pytest.raises(StaleRunTime):
        scd2_apply(snap2, run2, "id", ["city"], t2)


def test_insert_if_absent_keeps_existing_rows(spark):
    target = spark.createDataFrame([(0, "R1", "old")], "pos long, id string, v string")
    incoming = spark.createDataFrame([(1, "R1", "new"), (2, "R2", "x"), (3, "R2", "y")],
                                     "pos long, id string, v string")
    once = insert_if_absent(target, incoming, "id", ["pos"])
    assert sorted(tuple(r) for r in once.collect()) == [(0, "R1", "old"), (2, "R2", "x")]
    twice = insert_if_absent(once, incoming, "id", ["pos"])
    assert twice.count() == 2


def test_with_previous_crosses_bucket_boundaries(spark):
    rows = [(1, datetime(2024, 1, d, h), i) for i, (d, h) in enumerate([(1, 1), (1, 5), (3, 2), (7, 9), (7, 10)])]
    rows += [(None, datetime(2024, 1, 2), 99), (2, datetime(2024, 1, 1), 100)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, pos long")
    got = with_previous(df, "k", ["t", "pos"], ["pos"], F.to_date("t")).select(
        "pos", F.col("prev.pos").alias("prev_pos")).collect()
    assert dict((r["pos"], r["prev_pos"]) for r in got) == {0: None, 1: 0, 2: 1, 3: 2, 4: 3, 99: None, 100: None}


def test_count_strictly_below_is_exact(spark):
    values = [5.0, 1.0, 5.0, 3.0, None, 1.0, 9.0] * 3
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    got = {r["id"]: r["below"] for r in count_strictly_below(df, "v", "below", buckets=3).collect()}
    for i, v in enumerate(values):
        expected = None if v is None else sum(1 for w in values if w is not None and w < v)
        assert got[i] == expected


def test_count_strictly_below_many_matches_single(spark):
    rows = [(i, float(i % 7), (i * 3) % 5, None if i % 11 == 0 else float(i % 4)) for i in range(60)]
    rows.append((None, 2.0, 1, 1.0))
    df = spark.createDataFrame(rows, "id long, a double, b long, c double")
    from martforge.operators.ranking import count_strictly_below_many
    got = {r["id"]: (r["ra"], r["rb"], r["rc"]) for r in
           count_strictly_below_many(df, "id", {"a": "ra", "b": "rb", "c": "rc"}).collect()}
    for i, a, b, c in rows:
        expect = (sum(1 for r in rows if r[1] < a), sum(1 for r in rows if r[2] < b),
                  None if c is None else sum(1 for r in rows if r[3] is not None and r[3] < c))
        assert got[i] == expect


def test_order_fact_repeats_orders_of_customers_with_two_rows(spark):
    from martforge.plans.marts import dim_customers, fct_orders
    from martforge.plans.staging import stg_customers, stg_orders
    from martforge.schemas import ORDER_LINES
    base = {f.name: None for f in ORDER_LINES.fields}

    def line(order_id, customer, city, value):
        row = dict(base, order_id=str(order_id), order_customer_id=customer, customer_city=city,
                   sales=str(value), order_value_usd=str(value), order_date_dateorders="1/2/2024 3:04",
                   order_month="1", order_quarter="1", order_year="2024", is_weekend="False",
                   processed_at="2024-02-01T06:00:00")
        return row

    # Made-up all-text rows: customer 7 was seen at two addresses, customer 8 at one.
    raw_rows = [line(1, "7", "Oslo", 10.0), line(2, "7", "Rome", 20.0), line(3, "8", "Lima", 5.0),
                line(4, None, "Kyiv", 1.0)]
    cols = list(base) + ["order_value_usd", "order_value_gbp", "order_value_eur", "order_month",
                         "order_quarter", "order_year", "is_weekend", "processed_at", "order_date"]
    schema = ", ".join(f"`{c}` string" for c in dict.fromkeys(cols))
    raw = spark.createDataFrame([tuple(r.get(c) for c in dict.fromkeys(cols)) for r in raw_rows], schema)
    orders = stg_orders(raw)
    dim = dim_customers(stg_customers(raw), orders)
    stats = {(r["customer_id"], r["city"]): (r["total_orders"], r["lifetime_value_usd"]) for r in dim.collect()}
    assert stats[("7", "Oslo")] == (2, 30.0) and stats[("7", "Rome")] == (2, 30.0)
    assert stats[(None, "Kyiv")] == (0, None)
    fact = fct_orders(orders, dim)
    per_order = {r["order_id"]: r["n"] for r in fact.groupBy("order_id").count().withColumnRenamed("count", "n").collect()}
    assert per_order == {"1": 2, "2": 2, "3": 1, "4": 1}


def test_frequent_keys_and_salted_join_equal_plain_join(spark):
    from martforge.operators.joins import frequent_keys, salted_left_join
    rows = [(i, 1 if i % 3 == 0 else i % 50, float(i)) for i in range(3000)] + [(9999, None, 1.0)]
    left = spark.createDataFrame(rows, "id long, k long, v double")
    right = spark.createDataFrame([(k, f"name{k}") for k in range(0, 40)] + [(1, "again")], "rk long, name string")
    hot = frequent_keys(left, "k", 0.05)
    assert hot == [1]
    salted = salted_left_join(left, right, "k", "rk", hot, F.xxhash64("id"), salts=8)
    plain = left.join(right, left["k"] == right["rk"], "left")
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_one_pass_customer_dimension_equals_the_join_form(spark):
    from datetime import datetime as dt
    from martforge.plans import marts, staging
    from martforge.plans.context import Pipeline
    from tests.conftest import data_dir
    run = Pipeline(spark, data_dir("odd"), dt(2024, 2, 1, 6))
    one_pass = marts.dim_customers_one_pass(staging.customer_orders(run.raw_orders))
    joined = marts.dim_customers(run.stg_customers, run.stg_orders)
    assert one_pass.columns == joined.columns
    from tests.compare import assert_same_rows
    assert_same_rows([tuple(r) for r in one_pass.collect()], [tuple(r) for r in joined.collect()])


def test_duplicate_export_lines_groups_exact_copies_only(spark):
    from martforge.functions.values import nans_to_nulls
    from martforge.plans.audits import duplicate_export_lines
    schema = "source_line long, order_id long, order_item_id long, status string, city string, sales double"
    rows = [
        (0, 1, 10, "COMPLETE", "Oslo", 5.0),
        (7, 1, 10, "COMPLETE", "Oslo", 5.0),       # copy of line 0
        (9, 1, 10, "COMPLETE", "Oslo", 5.0),       # another copy
        (3, 1, 10, "CLOSED", "Oslo", 5.0),         # same item, status moved on: not a copy
        (1, 2, 20, None, "Rome", float("nan")),
        (8, 2, 20, None, "Rome", float("nan")),    # NULL equals NULL, NaN equals NaN
        (2, 3, 30, "X", None, 1.0),
        (5, 3, 30, None, "X", 1.0),                # NULLs in different columns: hash may collide, not a copy
    ]
    df = nans_to_nulls(spark.createDataFrame(rows, schema))
    got = sorted(tuple(r) for r in duplicate_export_lines(df).collect())
    assert got == [(0, 9, 2, 1, 10), (1, 8, 1, 2, 20)]


def test_scd2_rejects_repeated_keys_without_an_ordering(spark):
    from martforge.operators.history import DuplicateKeys
    # Made-up customer seen at two addresses in one run.
    run = spark.createDataFrame([("1", "Oslo", "a@x", 1), ("1", "Rome", "a@x", 2)], CUSTOMER + ", pos long")
    with pytest.raises(DuplicateKeys):
        scd2_apply(None, run.drop("pos"), "id", ["city"], datetime(2024, 1, 1))
    ordered = scd2_apply(None, run, "id", ["city"], datetime(2024, 1, 1), order_by=["pos"])
    assert [r["city"] for r in ordered.collect()] == ["Oslo"]


def test_extreme_before_crosses_blocks(spark):
    from martforge.operators.sequence import extreme_before
    rows = [(0, o, v) for o, v in enumerate([5, 3, 9, 1, 2, 8, 10, 4])] + [(1, 0, 7), (1, 1, 6)]
    df = spark.createDataFrame(rows, "k int, pos long, v long")
    before = {(r["k"], r["pos"]): r["m"] for r in
              extreme_before(df, "k", F.col("pos"), "v", "m", block_size=3).collect()}
    after = {(r["k"], r["pos"]): r["m"] for r in
             extreme_before(df, "k", -F.col("pos"), "v", "m", kind="min", block_size=3).collect()}
    for k, pos, _v in rows:
        earlier = [v for kk, p, v in rows if kk == k and p < pos]
        later = [v for kk, p, v in rows if kk == k and p > pos]
        assert before[(k, pos)] == (max(earlier) if earlier else None)
        assert after[(k, pos)] == (min(later) if later else None)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 72 * 60)),
                min_size=1, max_size=40))
def test_with_previous_matches_brute_force(spark, rows):
    from datetime import timedelta
    base = datetime(2024, 1, 1)
    data = [(k, base + timedelta(minutes=m), i) for i, (k, m) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, t timestamp_ntz, pos long")
    got = {r["pos"]: r["prev_pos"] for r in with_previous(df, "k", ["t", "pos"], ["pos"], F.to_date("t"))
           .select("pos", F.col("prev.pos").alias("prev_pos")).collect()}
    for k, t, pos in data:
        earlier = [(tt, p) for kk, tt, p in data if kk == k and (tt, p) < (t, pos)]
        assert got[pos] == (max(earlier)[1] if earlier else None)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.floats(-5, 5, allow_nan=False)),
                min_size=1, max_size=30))
def test_stacked_ranks_match_brute_force(spark, rows):
    from martforge.operators.ranking import count_strictly_below_many
    data = [(i, a, b) for i, (a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, a long, b double")
    got = {r["id"]: (r["ra"], r["rb"]) for r in
           count_strictly_below_many(df, "id", {"a": "ra", "b": "rb"}, buckets=4).collect()}
    for i, a, b in data:
        ra = None if a is None else sum(1 for _j, x, _y in data if x is not None and x < a)
        rb = sum(1 for _j, _x, y in data if y < b)
        assert got[i] == (ra, rb)
