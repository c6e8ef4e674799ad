"""Source targets, apportionment and the mix against plain Python."""

from __future__ import annotations

import random
import re

import pytest

from martforge.llm.mixing import apportion, mix_sources, mixed_documents, source_targets, word_count


def plain_targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2) -> dict:
    names = sorted((name for name in sizes if name is not None), key=str.encode) + [None] * (None in sizes)
    weight = {name: weights[place % len(weights)] for place, name in enumerate(names)}
    targets, open_ = {}, set(names)
    while True:
        left = share * sum(sizes.values()) - sum(targets.values())
        part = {name: left * weight[name] / sum(weight[x] for x in open_) for name in open_}
        above = [name for name in open_ if part[name] > most * sizes[name]]
        if not above:
            return targets | part
        targets |= {name: most * sizes[name] for name in above}
        open_ -= set(above)


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i}": int(10 ** rng.uniform(0, 5)) for i in range(9)} | {None: 500, "é": 0}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {row.source: row.target for row in source_targets(table).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_quotas_go_to_the_highest_quotients(spark):
    rng = random.Random(3)
    votes = {name: rng.randint(0, 10_000) for name in range(12)}
    seats = 157
    quotients = sorted((-count / (2 * seat + 1), name) for name, count in votes.items() for seat in range(seats))
    expected = {name: sum(own == name for _, own in quotients[:seats]) for name in votes}
    table = spark.createDataFrame([(0, name, count, seats) for name, count in votes.items()], "g int, name int, votes int, seats int")
    found = {row.name: row.quota for row in apportion(table, ["g"], "votes", "seats", ["name"]).collect()}
    assert found == expected


def make_rows() -> list:
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * int(10 ** rng.uniform(1, 3))), f"s{i % 5}") for i in range(300)]
    return rows + [(900, None, "s1"), (901, "", None), (902, "a  b\tc", None), (903, "x " * 50_000, "s2"), (None, "a b", "s0")]


@pytest.mark.parametrize("shard_words", [2_000, 1_000_000])
def test_every_source_reaches_its_target(documents, shard_words):
    rows = make_rows()
    found = mix_sources(documents(rows), shard_words=shard_words).collect()
    assert len(found) == len(rows)
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    for source, target in plain_targets(sizes).items():
        own = [row for row in found if row.source == source]
        assert own[0].target == pytest.approx(target)
        assert sum(row.taken for row in own) == pytest.approx(target, rel=0.01, abs=20)
    assert all(0 <= row.taken <= 2 * row["size"] for row in found)
    assert all(row.taken == row.passes * row["size"] + row.words for row in found)


def test_the_mix_holds_the_words_it_counts(documents):
    table = documents(make_rows())
    taken = {row.doc_id: row.taken for row in mix_sources(table).collect() if row.taken}
    mixed = mixed_documents(table)
    assert mixed.columns == table.columns
    found: dict = {}
    for row in mixed.select("doc_id", word_count("text").alias("words")).collect():
        found[row.doc_id] = found.get(row.doc_id, 0) + row.words
    assert found == taken


def test_an_empty_table_and_texts_without_words(documents):
    assert mix_sources(documents([(1, "a")]).filter("false")).count() == 0
    assert [row.taken for row in mix_sources(documents([(1, ""), (2, None)])).collect()] == [0, 0]
