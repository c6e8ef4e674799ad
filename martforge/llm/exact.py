"""Exact duplicates by naming blocks.

Texts are cut into blocks of a fixed number of bytes. All blocks are sorted, and a
block's name is its rank among the distinct ones. Then neighbouring names of a
text are paired, and the pairs are sorted and named in the same way, until one
name is left for each text. Two texts have the same number of blocks and the same last name
only if they are identical, so no hash can confuse them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.tables import drop_repeated_rows, store

BLOCK_BYTES = 8_192
KEPT = ["doc_id", "text_hash", "place", "blocks"]


def _rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank the values of a sorted partition, and say how it begins, ends and counts."""
    part, rank, first, last, columns = TaskContext.get().partitionId(), -1, None, None, []

    def batch(columns: list[pa.Array], ranks: np.ndarray, ends: list[bytes | None]) -> pa.RecordBatch:
        size = len(ranks)
        added = [pa.array(np.full(size, part), pa.int32()), pa.array(ranks, pa.int64())]
        added += [pa.array([end] * size, pa.binary()) for end in ends]
        return pa.RecordBatch.from_arrays([*columns, *added], [*KEPT, "part", "rank", "first", "last"])

    for rows in batches:
        if not rows.num_rows:
            continue
        values = rows.column("value").to_numpy(zero_copy_only=False)
        ranks = rank + np.cumsum(np.append(values[0] != last, values[1:] != values[:-1]))
        first, last, rank = values[0] if first is None else first, values[-1], int(ranks[-1])
        columns = [rows.column(name) for name in KEPT]
        yield batch(columns, ranks, [None, None])
    if first is not None:
        ends = [hashlib.sha256(end).digest() for end in (first, last)]
        yield batch([pa.nulls(1, column.type) for column in columns], np.array([rank]), ends)


def name_values(rows: DataFrame) -> DataFrame:
    """Replace each ``value`` (binary) by ``name``, its rank among all distinct values.

    Values are sorted by their first bytes and then by digest, so that the sample that sets
    the sort's ranges stays small, and are compared as a whole. The sort also goes
    by document, so a value that a large share of the rows hold is spread over as
    many tasks as it needs. A range that begins with the value its predecessor
    ends with goes on with that name.
    """
    id_type = dict(rows.dtypes)["doc_id"]
    schema = (
        f"doc_id {id_type}, text_hash long, place long, blocks long, part int, rank long, first binary, last binary"
    )
    order = [F.substring("value", 1, 16), F.unhex(F.sha2("value", 256)), "text_hash", "doc_id", "place"]
    ranked = store(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_rank, schema), "names")
    offsets, total, before = [], 0, None
    for range_ in ranked.filter("first is not null").select("part", "rank", "first", "last").orderBy("part").collect():
        offsets.append((range_.part, total - (range_.first == before)))
        total, before = offsets[-1][1] + range_.rank + 1, range_.last
    # One row per range of the sort, whatever the table's size.
    spark = rows.sparkSession
    starts = spark.createDataFrame(offsets, "part int, start long")
    return (
        ranked.filter("first is null").join(F.broadcast(starts), "part")
        .select("doc_id", "text_hash", "place", "blocks", (F.col("start") + F.col("rank")).alias("name"))
    )


def text_identities(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One collision-free identity per text: ``doc_id, text_hash, level, name``.

    Rows that repeat both id and text come out once. ``text_hash`` only tells apart
    the texts of a repeated id.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    count = F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1))
    blocks = (
        documents.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("bytes"))
        .select("doc_id", "text_hash", "bytes", count.alias("blocks"))
        .withColumn("place", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("value", F.expr(f"substring(bytes, cast(place * {block_bytes} + 1 as int), {block_bytes})"))
        .drop("bytes")
    )
    names = name_values(blocks)
    levels = [names.filter("blocks = 1").select("doc_id", "text_hash", F.lit(0).alias("level"), "name")]
    most = names.agg(F.max("blocks")).first()[0] or 1
    while most > 1:
        most = (most + 1) // 2
        half = F.floor(F.col("place") / 2)
        pairs = (
            names.filter("blocks > 1")
            .groupBy("doc_id", "text_hash", half.alias("place"))
            .agg(
                F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
                F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right"),
                F.max(F.ceil(F.col("blocks") / 2)).alias("blocks"),
            )
            .withColumn("value", F.concat_ws(",", "left", "right").cast("binary"))
        )
        names = name_values(pairs)
        levels.append(
            names.filter("blocks = 1").select("doc_id", "text_hash", F.lit(len(levels)).alias("level"), "name")
        )
    identities = levels[0]
    for level in levels[1:]:
        identities = identities.unionByName(level)
    return identities.distinct()


def exact_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each row's group of identical texts: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of each group the row with the largest id stays. A NULL text equals an empty
    one. Rows with a NULL id stay only where their group has no other id, and
    rows that repeat an id and its text share one decision. Other columns of
    ``documents`` are not used.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = documents.select("doc_id", F.xxhash64(text).alias("text_hash"), F.sha2(text, 256).alias("text_sha256"))
    found = text_identities(documents, block_bytes).withColumnRenamed("doc_id", "named_id")
    found = found.withColumnRenamed("text_hash", "named_hash")
    named = store(
        rows.join(found, F.col("doc_id").eqNullSafe(F.col("named_id")) & (F.col("text_hash") == F.col("named_hash")))
        .select("doc_id", "text_sha256", "level", "name"),
        "identities",
    )
    # Read back from storage, so that a common text's rows are split over several tasks of the join.
    groups = store(
        named.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "copies"
    )
    return named.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``documents`` without the rows that ``exact_duplicates`` doesn't keep, with all their columns.

    Of rows that repeat both id and text one stays.
    """
    documents = drop_repeated_rows(documents)
    dropped = exact_duplicates(documents, block_bytes).filter("not kept").select("doc_id", "text_sha256").distinct()
    digest = F.sha2(F.coalesce(documents["text"].cast("binary"), F.lit(b"")), 256)
    same = documents["doc_id"].eqNullSafe(dropped["doc_id"]) & (digest == dropped["text_sha256"])
    return documents.join(dropped, same, "left_anti")
