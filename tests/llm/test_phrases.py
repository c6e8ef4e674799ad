"""Repeated passages against a plain look at every run of words."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

from martforge.llm.phrases import WINDOW_WORDS, deflated, first_documents, repeated_passages


def plain_result(rows: list) -> list:
    first: dict = {}
    order = [(doc_id if doc_id is not None else 2**63 - 1, (text or "").encode().split()) for doc_id, text in rows]
    runs = [[tuple(words[i:i + WINDOW_WORDS]) for i in range(len(words) - WINDOW_WORDS + 1)] for _, words in order]
    for (doc_id, _), own in zip(order, runs):
        for run in own:
            first[run] = min(first.get(run, doc_id), doc_id)
    found = []
    for (doc_id, _), (own_id, words), own in zip(rows, order, runs):
        gone = {i + j for i, run in enumerate(own) if first[run] < own_id for j in range(WINDOW_WORDS)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in gone)
        found.append((doc_id, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return found


def key(row: tuple) -> tuple:
    return (row[0] is None, row[0] or 0, *row[1:])


@pytest.mark.parametrize("seed,groups", [(1, 50_000), (2, 40)])
def test_repeats_equal_plain_look(documents, monkeypatch, seed, groups):
    monkeypatch.setattr("martforge.llm.phrases.SHARD_PASSAGES", groups)
    monkeypatch.setattr("martforge.llm.wordbytes.GROUP_BYTES", 2_000)
    rng = random.Random(seed)

    def words(count: int, known: int = 400) -> str:
        return " ".join(f"w{rng.randrange(known)}" for _ in range(count))

    shared = [words(size) for size in (12, 13, 14, 30, 80, 700)]
    rows = [
        (i * 3 % 101, rng.choice(["\n", " ", "\t "]).join([words(rng.randrange(40)), rng.choice(shared), words(rng.randrange(40))]))
        for i in range(100)
    ]
    rows += [(200 + i, shared[4]) for i in range(60)]  # a large group of copies
    rows += [(300 + i, words(30, 2)) for i in range(40)]  # very frequent words
    rows += [(400, "again and " * 3_000), (401, "again and " * 20), (402, None), (403, ""), (404, " \n"), (405, "É é " * 9)]
    rows += [(None, shared[3]), (None, shared[3]), (406, "é é " * 9), (5, shared[5]), (5, shared[5])]
    found = repeated_passages(documents(rows)).collect()
    assert sorted([(x.doc_id, x.n_words, x.n_removed, x.kept_sha256) for x in found], key=key) == sorted(plain_result(rows), key=key)
    for row in found:
        assert sum(end - start for start, end in row.spans) == row.n_removed
        assert (row.kept_text is None) == (row.n_removed == 0)


def test_automaton_finds_the_first_document_of_every_run():
    rng = np.random.default_rng(5)
    passages = [(b" ".join(b"%d" % word for word in rng.integers(0, 2, 16)), int(rng.integers(0, 2**40))) for _ in range(4_000)]
    first: dict = {}
    for text, doc_id in passages:
        words = text.split()
        for i in range(4):
            run = tuple(words[i:i + WINDOW_WORDS])
            first[run] = min(first.get(run, doc_id), doc_id)
    expected = [[first[tuple(text.split()[i:i + WINDOW_WORDS])] for i in range(4)] for text, _ in passages]
    assert first_documents(passages) == expected


def test_texts_are_shuffled_in_less_room(spark):
    text = " ".join(f"word{place * place % 97}" for place in range(300)).encode()
    rows = spark.createDataFrame([(1, text), (2, b""), (3, None)], "place int, text binary")
    packed = {row.place: row.packed for row in rows.select("place", deflated("text").alias("packed")).collect()}
    assert len(packed[1]) < len(text) / 2
    assert zlib.decompress(packed[1]) == text and zlib.decompress(packed[2]) == b"" and packed[3] is None


def test_repeats_of_no_documents(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
