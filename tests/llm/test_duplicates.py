"""Exact and near duplicates against plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pandas as pd
import pytest
import xxhash

from martforge.llm.components import connected_components
from martforge.llm.exact import drop_exact_duplicates, exact_duplicates
from martforge.llm.simhash import drop_near_duplicates, fingerprints, gray_rank, links_within, near_duplicates, near_links

LONG = "word " * 20_000
ROWS = [
    (1, "same"), (2, "same"), (3, "same "), (4, None), (5, ""), (6, LONG), (7, LONG), (8, LONG + "x"), (None, "same"),
    (None, "alone"), (9, "twice"), (9, "twice"), (9, "other"), (10, "é" * 5000), (11, "é" * 5000), (12, "x" + "é" * 5000),
]


@pytest.mark.parametrize("block_bytes", [64, 8192])
def test_exact_duplicates_equal_grouping_by_text(documents, block_bytes):
    found = exact_duplicates(documents(ROWS), block_bytes).collect()
    texts = [(doc_id, text or "") for doc_id, text in ROWS]
    expected = []
    for doc_id, text in texts:
        group = [other for other, own in texts if own == text]
        keep = max((other for other in group if other is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append((doc_id, keep, len(group), doc_id == keep, digest))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_dropping_exact_duplicates_keeps_columns_and_one_of_each_text(documents):
    table = documents(ROWS)
    kept = drop_exact_duplicates(table)
    assert kept.columns == table.columns
    # Of rows that repeat id and text, one stays.
    expected = [(2, "same"), (3, "same "), (5, ""), (7, LONG), (8, LONG + "x"), (None, "alone")]
    expected += [(9, "twice"), (9, "other"), (11, "é" * 5000), (12, "x" + "é" * 5000)]
    assert sorted(str(tuple(x)) for x in kept.select("doc_id", "text").collect()) == sorted(map(str, expected))


def test_duplicates_of_an_empty_table(documents, spark):
    empty = documents([(1, "a")]).filter("false")
    assert exact_duplicates(empty).count() == 0
    assert near_duplicates(empty).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def test_fingerprints_of_short_empty_and_very_long_texts():
    rng = random.Random(1)
    long = " ".join(rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(400_000))
    texts = ["", None, "One", "one two", "a b c", "A b\tC\n d é É", "  ", "the " * 50, long]
    found = fingerprints(pd.Series([None if text is None else text.encode() for text in texts]))
    assert [int(x) for x in found.view(np.uint64)] == [plain_fingerprint(text) for text in texts]


def test_gray_rank_is_the_position_in_the_gray_sequence():
    sequence = np.array([i ^ (i >> 1) for i in range(1000)], np.uint64)
    assert gray_rank(sequence).tolist() == list(range(1000))


def near_codes(count: int, seed: int) -> np.ndarray:
    """Random 64-bit codes and copies of them with up to three flipped bits."""
    rng = np.random.default_rng(seed)
    codes = rng.integers(0, 2**63, count, dtype=np.uint64)
    for _ in range(3):
        flipped = rng.choice(codes, count) ^ (np.uint64(1) << rng.integers(0, 64, count, dtype=np.uint64))
        codes = np.unique(np.append(codes, flipped))
    return codes


def test_index_finds_every_close_pair():
    codes = near_codes(700, 3)
    codes = codes[np.argsort(gray_rank(codes))]
    a, b = links_within(codes, 2)
    close = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    assert set(zip(a.tolist(), b.tolist())) == {(i, j) for i, j in np.argwhere(close).tolist() if i < j}


@pytest.mark.parametrize("large_node", [4096, 3])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, large_node):
    monkeypatch.setattr("martforge.llm.simhash.LARGE_NODE", large_node)
    codes = near_codes(150, 5)
    table = spark.createDataFrame([(int(code),) for code in codes.view(np.int64)], "code long")
    found = {row.node: row.component for row in connected_components(near_links(table)).collect()}
    label = codes.view(np.int64).copy()
    close = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    for _ in codes:
        label = np.where(close, label[None, :], 2**63 - 1).min(axis=1)
    assert [found.get(int(code), int(code)) for code in codes.view(np.int64)] == label.tolist()


def test_near_duplicates_and_their_removal(documents):
    rng = random.Random(4)
    text = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(3000))
    rows = [(5, text), (3, text + " end"), (8, text.upper()), (1, "something else here"), (9, None), (7, ""), (None, text)]
    table = documents(rows)
    found = {row.doc_id: (row.fingerprint, row.component_id) for row in near_duplicates(table).collect()}
    assert {doc_id: found[doc_id][1] for doc_id, _ in rows} == {5: 3, 3: 3, 8: 3, 1: 1, 9: 7, 7: 7, None: 3}
    assert all(found[doc_id][0] == f"{plain_fingerprint(text):016x}" for doc_id, text in rows)
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(row.doc_id for row in kept.collect()) == [1, 3, 7]


def test_components_of_a_long_chain(spark):
    order = random.Random(2).sample(range(300), 300)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001), (5, 5)], "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(300), 0), 1000: 1000, 1001: 1000}
