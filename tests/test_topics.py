"""Publishing with offsets, redelivery, and the resumable refresh of streamed orders."""

import json
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from martforge.schemas import BROKER_MESSAGE
from martforge.sources.landing import read_landing
from martforge.streaming import publish, refresh
from tests.conftest import data_dir

AT = datetime(2024, 1, 20, 9)


def message(offset, value, partition=0, topic="shop.orders", at=AT):
    return offset, partition, topic, at, None, value


def order(order_id, item_id=None):
    return json.dumps({"order_id": order_id, "order_item_id": item_id, "sales": 1.0})


def test_offsets_have_no_gaps_and_follow_the_source(spark):
    rows = [(line, "a" if line % 7 else "b") for line in range(3, 200, 2)]
    placed = publish.assign_offsets(spark.createDataFrame(rows, "source_line long, topic string"), partitions=3, block=10)
    found = {}
    for row in placed.orderBy("source_line").collect():
        found.setdefault((row["topic"], row["partition"]), []).append(row["offset"])
    assert sum(map(len, found.values())) == len(rows) and len(found) == 6
    assert all(offsets == list(range(len(offsets))) for offsets in found.values())


def test_every_line_is_published_once(spark):
    lines = read_landing(spark, data_dir("odd"), "order_lines")
    stored = publish.publish_with_offsets(lines, AT, tempfile.mkdtemp(prefix="run-") + "/topics")
    places = stored.groupBy("topic", "partition").agg(
        F.count("*").alias("n"), F.count_distinct("offset").alias("d"), F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    assert all((r["n"], r["lo"], r["hi"]) == (r["d"], 0, r["n"] - 1) for r in places.collect())
    items = stored.select(F.get_json_object("value", "$.order_item_id").cast("long").alias("i"))
    assert stored.count() == lines.count() and items.exceptAll(lines.select("order_item_id")).count() == 0


def test_redelivery_sends_once_and_sets_unusable_letters_aside(spark):
    # Made-up dead letters: two usable ones for line 1, one each for lines 2 and 3, the rest unusable.
    values = ['{"error": "a", "index": 1}', '{"error": "b", "index": 1}', '{"error": "c", "index": 2}',
              '{"index": 3}', '{"error": "x", "index": "2"}', '{"error": "x", "index": 2.5}', '{"error": "x"}',
              '{"error": "x", "index": 99}', '{"error": "x", "index": 2} {}', '{"error": "x", "ind', None, "[2]", "",
              '{"error": "x", "index": null}']
    dead = [message(i, v, 9, "shop.orders.dlq") for i, v in enumerate(values)]
    frame = spark.createDataFrame([*dead, message(0, order(5, 20))], BROKER_MESSAGE)
    lines = spark.createDataFrame([(1, 5, 10), (2, 5, 20), (3, 6, None), (4, 7, 40)],
                                  "source_line long, order_id long, order_item_id long")
    root = tempfile.mkdtemp(prefix="run-")
    found = {tuple(r) for r in publish.redeliver(frame, frame, lines, AT, root).collect()}
    assert found == {(1, 5, 10, 2, "b", False), (2, 5, 20, 1, "c", True), (3, 6, None, 1, None, False)}
    resent = spark.read.parquet(f"{root}/resent").select(F.get_json_object("value", "$.order_id")).collect()
    assert sorted(r[0] for r in resent) == ["5", "6"]
    assert sorted(r["offset"] for r in spark.read.parquet(f"{root}/quarantine").collect()) == list(range(4, 14))
