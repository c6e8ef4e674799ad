"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order.

Two fingerprints that differ in few bits agree on some whole segments. Those
masked segments are the index's upper nodes, and Spark deals the fingerprints
out by them. Below, fingerprints are sorted by their rank in the reflected Gray
code, where neighbours tend to differ in few bits. Groups of neighbours are
nodes that hold the bits all their members share. A search compares two nodes on
their shared bits only, adds up the differences on the way down, and drops both
groups once the sum is too large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.components import connected_components
from martforge.llm.tables import drop_repeated_rows, store, whole_groups
from martforge.llm.wordbytes import word_groups

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 2
FANOUT = 32
# A first-level node with more fingerprints than this gets a second level.
LARGE_NODE = 4_096
ALL_BITS = np.uint64(2**64 - 1)


def fingerprints(texts: pd.Series, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of each text over its word shingles, as signed 64-bit integers."""
    ones, count = np.zeros((len(texts), 64), np.int64), np.zeros(len(texts), np.int64)
    tail: list[bytes] = []
    tail_row = -1

    def add(row: int, words: list[bytes]) -> np.ndarray:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        found = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        count[row] += len(found)
        return found

    for words, rows in word_groups(texts, lower=True):
        ends = np.flatnonzero(np.append(rows[1:] != rows[:-1], True)) + 1 if len(rows) else []
        begin, digests, owners = 0, [], []
        for end in ends:
            row, own = int(rows[begin]), words[begin:end]
            if row == tail_row:  # a long text goes on: its last words belong to the next shingles
                own = tail + own
            tail, tail_row = own[-(shingle_words - 1):] if shingle_words > 1 else [], row
            if len(own) >= shingle_words:
                digests.append(add(row, own))
                owners.append(row)
            begin = end
        if digests:
            bits = np.unpackbits(np.concatenate(digests).astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            starts = np.cumsum([0, *map(len, digests[:-1])])
            np.add.at(ones, owners, np.add.reduceat(bits, starts, axis=0, dtype=np.int64))
    for row in np.flatnonzero(count == 0):
        words = (texts.iloc[row] or b"").lower().split()
        if words:
            digest = np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], ">u8")
            ones[row], count[row] = np.unpackbits(digest.view(np.uint8)), 1
    return np.packbits(2 * ones > count[:, None], axis=1).view(">u8").ravel().astype(np.uint64).view(np.int64)


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of SimHash fingerprints; texts without words, and NULLs, get zero."""
    column = F.col(text) if isinstance(text, str) else text

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(fingerprints(texts, shingle_words))

    return simhash(column.cast("binary"))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """From the root's children down to the codes: each node's shared bits, and their values."""
    levels = [(np.full(len(codes), ALL_BITS), codes)]
    while len(levels[0][0]) > FANOUT:
        masks, values = levels[0]
        starts = np.arange(0, len(masks), FANOUT)
        first = np.repeat(values[starts], np.diff(np.append(starts, len(masks))))
        shared = np.bitwise_and.reduceat(masks & ~(values ^ first), starts)
        levels.insert(0, (shared, values[starts] & shared))
    return levels


def links_within(codes: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of ``codes``, sorted by Gray rank, that differ in at most ``most_bits`` bits."""
    levels = _levels(codes)
    found_a, found_b = [], []
    a, b = np.triu_indices(len(levels[0][0]))
    todo = [(0, a, b, np.zeros(len(a), np.int64), np.zeros(len(a), np.uint64))]
    while todo:
        level, a, b, differences, compared = todo.pop()
        masks, values = levels[level]
        shared = masks[a] & masks[b]
        differences = differences + np.bitwise_count((values[a] ^ values[b]) & shared & ~compared)
        near = differences <= most_bits
        a, b, differences, shared = a[near], b[near], differences[near], shared[near]
        if level == len(levels) - 1:
            found_a.append(a[a < b])
            found_b.append(b[a < b])
            continue
        below = len(levels[level + 1][0])
        step = np.arange(FANOUT)
        for at in range(0, len(a), 1024):
            part = slice(at, at + 1024)
            shape = (len(a[part]), FANOUT, FANOUT)
            left = np.broadcast_to((a[part, None] * FANOUT + step)[:, :, None], shape).ravel()
            right = np.broadcast_to((b[part, None] * FANOUT + step)[:, None, :], shape).ravel()
            inside = (left <= right) & (right < below)
            todo.append((
                level + 1, left[inside], right[inside],
                np.repeat(differences[part], FANOUT**2)[inside], np.repeat(shared[part], FANOUT**2)[inside],
            ))
    return np.concatenate(found_a), np.concatenate(found_b)


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that each place is linked to, directly or not."""
    root = np.arange(size)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]


def _masks(bits: np.ndarray, most_bits: int) -> list[int]:
    """Masks over ``bits`` of which any two codes within ``most_bits`` differences agree on one at least."""
    segments = [int(np.bitwise_or.reduce(np.uint64(1) << part)) for part in np.array_split(bits, most_bits + 2)]
    return [x | y for x, y in combinations(segments, 2)]


def near_links(codes: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``code`` values within ``most_bits`` (0 to 2) of each other.

    Within an index node a chain of links stands for all its pairs: each code
    is linked to the smallest place of its connected group. So there are never
    more links than codes in a node. Large nodes are split once more, after
    which 16 bits are free and a node can't exceed 65,536 codes.
    """
    all_bits = np.arange(64, dtype=np.uint64)
    first = _masks(all_bits, 2)

    def second(mask: int) -> list[int]:
        free = np.array([bit for bit in range(64) if not mask >> bit & 1], np.uint64)
        return [mask | part for part in _masks(free, 2)]

    def signed(mask: int) -> int:
        return mask - 2**64 if mask >= 2**63 else mask

    def under(masks: list[int]) -> Column:
        return F.explode(F.array(*[F.lit(signed(mask)).cast("long") for mask in masks]))

    nodes = codes.select("code").distinct().select("code", under(first).alias("mask"))
    nodes = nodes.withColumn("shared", F.col("code").bitwiseAND(F.col("mask")))
    sizes = nodes.groupBy("mask", "shared").count().filter("count > 1")
    nodes = store(nodes.join(sizes, ["mask", "shared"]), "gray-nodes")
    split = F.lit(None).cast("array<bigint>")
    for mask in first:
        split = F.when(
            F.col("mask") == signed(mask), F.array(*[F.lit(signed(x)).cast("long") for x in second(mask)])
        ).otherwise(split)
    large = nodes.filter(F.col("count") > LARGE_NODE).select("code", F.explode(split).alias("mask"))
    large = large.withColumn("shared", F.col("code").bitwiseAND(F.col("mask")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in whole_groups(batches, ["mask", "shared"]):
            a, b = [], []
            for group in groups:
                if len(group) == 1:
                    continue
                found = group["code"].to_numpy().view(np.uint64)
                found = found[np.argsort(gray_rank(found))]
                root = _roots(len(found), *links_within(found, most_bits))
                linked = np.flatnonzero(root != np.arange(len(found)))
                a.append(found[linked])
                b.append(found[root[linked]])
            if a:
                yield pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    return (
        nodes.filter(F.col("count") <= LARGE_NODE).select("mask", "shared", "code")
        .unionByName(large.select("mask", "shared", "code"))
        .repartition("mask", "shared")
        .sortWithinPartitions("mask", "shared")
        .mapInPandas(search, "a long, b long")
    )


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Each row's fingerprint and group, as ``doc_id, fingerprint, component_id, text_hash``.

    Rows are linked when their fingerprints differ in at most ``most_bits`` bits,
    and ``component_id`` is the smallest id reachable over links. Fingerprints are
    compared once each, however many rows share them. NULL and empty texts have
    fingerprint zero and are linked like any other. A group in which every id is
    NULL has a NULL component. ``text_hash`` tells apart the texts of a repeated id.
    Other columns of ``documents`` are not used.
    """
    rows = store(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint("text", shingle_words).alias("code")),
        "fingerprints",
    )
    codes = store(rows.groupBy("code").agg(F.min("doc_id").alias("first_id")), "codes")
    components = connected_components(near_links(codes, most_bits))
    linked = codes.join(components.withColumnRenamed("node", "code"), "code", "left")
    linked = store(linked.withColumn("component", F.coalesce("component", "code")), "groups")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "component").select("code", "component_id")
    return rows.join(named, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id", "text_hash"
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``documents`` with one row of each group, that of the smallest id, and with all columns.

    Of rows that repeat both id and text one stays.
    """
    documents = drop_repeated_rows(documents)
    dropped = (
        near_duplicates(documents, shingle_words, most_bits)
        .filter(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id", "text_hash").distinct()
    )
    same = documents["doc_id"].eqNullSafe(dropped["doc_id"])
    return documents.join(dropped, same & (F.xxhash64(documents["text"]) == dropped["text_hash"]), "left_anti")
