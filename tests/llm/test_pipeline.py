"""The corpus pipeline on small tables with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"word{i}" for i in range(400)]


def write(spark, folder, rows, labels):
    spark.createDataFrame(
        [(doc_id, text, "en", source, len(text or "")) for doc_id, text, source in rows], COLUMNS
    ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def stages(spark, folder):
    """The documents that each stage leaves, and what the last one returns."""
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = corpus_pipeline.store(stage(spark, docs, str(folder)), "stage")
        left[name] = sorted((row.doc_id is None, row.doc_id or 0) for row in docs.select("doc_id").collect())
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == columns
    return left, docs


def ids(*numbers):
    return sorted((number is None, number or 0) for number in numbers)


@pytest.fixture
def rows():
    """Made-up texts; every fourth one holds an invented insult."""
    rng = random.Random(6)
    texts = [" ".join(rng.choices(WORDS, k=60)) for _ in range(400)]
    return [(i, text + (" you grübbo" if i % 4 == 0 else " my friend"), f"s{i % 3}") for i, text in enumerate(texts)]


def test_every_stage_takes_effect(spark, tmp_path, rows):
    near = rows[2][1].split(" ")
    odd = [
        (1_001, rows[1][1], "s1"), (1_001, rows[1][1], "s1"), (1_002, "", None), (1_003, None, "s0"), (1_004, "one word", "s2"),
        (1_005, " ".join([*near[:30], "", *near[30:]]), "s0"),
    ]
    write(spark, tmp_path, rows + odd, [(i, 1, int(i % 4 == 0)) for i, _, _ in rows])
    left, plan = stages(spark, tmp_path)
    clean = [i for i, _, _ in rows if i % 4]
    assert left["toxicity"] == ids(*clean, *(row[0] for row in odd))
    # Of identical texts the largest id stays, and one of its repeated rows.
    assert left["exact dedup"] == ids(*(i for i in clean if i != 1), 1_001, 1_003, 1_004, 1_005)
    # A text that differs only in white space has the same fingerprint, and the smallest id stays.
    assert left["near dedup"] == ids(*(i for i in clean if i != 1), 1_001, 1_003, 1_004)
    assert set(left["source mixing"]) <= set(left["near dedup"])
    assert set(left["packing"]) == set(left["source mixing"])
    assert {"piece", "sequence_id", "offset"} <= set(plan.columns)


def test_corpus_without_labels_stays(spark, tmp_path, rows):
    write(spark, tmp_path, rows[:50], [])
    left, _ = stages(spark, tmp_path)
    assert left["toxicity"] == left["near dedup"] == ids(*range(50))


def test_empty_corpus(spark, tmp_path):
    write(spark, tmp_path, [], [(1, 1, 1), (2, 0, 0)])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
