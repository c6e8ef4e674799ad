"""Quality and toxicity models on held-out rows of invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from martforge.llm.labelled import fit_logistic, held_out
from martforge.llm.quality import fit_quality
from martforge.llm.toxicity import fit_toxicity, phrases, word_contexts

WORDS = ["river", "stone", "walks", "green", "slowly", "under", "bridge", "morning", "letter", "window", "garden", "quiet"]
ODD_TEXTS = [(10_001, None), (10_002, ""), (10_003, "   "), (10_004, "stone " * 300_000), (None, "river"), (10_001, "é")]


def invented(rows: int, bad_words: list[str], share: float) -> tuple[list, list]:
    """Made-up texts; every third one holds some of ``bad_words`` and is labelled 1."""
    rng = random.Random(9)
    texts, labels = [], []
    for doc_id in range(rows):
        bad = doc_id % 3 == 0
        words = [rng.choice(bad_words) if bad and rng.random() < share else rng.choice(WORDS) for _ in range(60)]
        texts.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(bad)))
    return texts, labels


@pytest.mark.parametrize(
    ("fit", "label", "bad_words", "share"),
    [(fit_quality, "quality", ["$$$", "!!!", "###"], 0.4), (fit_toxicity, "toxic", ["snarfle", "snarflix", "gribbo"], 0.1)],
)
def test_held_out_rows_are_told_apart(spark, documents, fit, label, bad_words, share):
    texts, labels = invented(600, bad_words, share)
    table = documents(texts + ODD_TEXTS)
    marked = spark.createDataFrame([*labels, (1, None), (None, 1), (99_999, 1)], f"doc_id long, {label} int")
    model = fit(table, marked)
    scored = table.select("doc_id", held_out("doc_id").alias("held_out"), model.score("text").alias("score")).collect()
    assert len(scored) == len(texts) + len(ODD_TEXTS)
    assert all(0 <= row.score <= 1 for row in scored)
    truth = dict(labels)
    checked = [(row.score >= 0.5) == truth[row.doc_id] for row in scored if row.held_out and row.doc_id in truth]
    assert len(checked) > 80
    assert sum(checked) / len(checked) > 0.97


def test_held_out_rows_teach_nothing(spark, documents):
    texts, labels = invented(300, ["snarfle"], 0.1)
    table = documents(texts)
    out = {row.doc_id for row in table.filter(held_out("doc_id")).collect()}
    turned = [(doc_id, 1 - label if doc_id in out else label) for doc_id, label in labels]
    models = [fit_toxicity(table, spark.createDataFrame(rows, "doc_id long, toxic int")) for rows in (labels, turned)]
    assert models[0].slope == models[1].slope
    assert models[0].alone.tobytes() == models[1].alone.tobytes()
    assert models[0].pair_ratio.tobytes() == models[1].pair_ratio.tobytes()


def test_without_labels_or_documents_quality_is_one_half(spark, documents):
    table = documents([(1, "some text"), (2, None)])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [row.score for row in table.select(fit_quality(table, none).score("text").alias("score")).collect()] == [0.5, 0.5]
    empty = table.filter("false")
    assert empty.select(fit_quality(empty, none).score("text")).collect() == []


def test_without_labels_of_both_kinds_there_is_no_toxicity_model(spark, documents):
    table = documents([(i, "some text") for i in range(40)])
    assert fit_toxicity(table, spark.createDataFrame([], "doc_id long, toxic int")) is None
    assert fit_toxicity(table, spark.createDataFrame([(i, 0) for i in range(40)], "doc_id long, toxic int")) is None


def test_wrong_labels_do_not_move_the_border():
    x = np.concatenate([np.linspace(0, 0.2, 900), np.linspace(0.3, 1.5, 100)])
    y = (x > 0.25).astype(int)
    y[:8] = 1  # mislabelled, far from the border
    slope, intercept = fit_logistic(x, y)
    assert 0.2 < -intercept / slope < 0.3


def test_capitals_and_punctuation_do_not_hide_an_expression(spark):
    """The texts and their insult are made up for the test."""
    rows = [(i, f"plain words number {i} " + ("you grübbo" if i % 4 == 0 else "you friend"), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.select("doc_id", "toxic"))
    asked = spark.createDataFrame([("(YOU GRÜBBO!!)",), ("(YOU FRIEND!!)",)], "text string")
    scores = [row[0] for row in asked.select(model.score("text")).collect()]
    assert scores[0] > 0.5 > scores[1]


def test_phrase_of_ordinary_words(spark, documents):
    """Made-up texts with the same words, which are toxic where "stone" follows "river"."""
    rng = random.Random(4)
    others = [word for word in WORDS if word not in ("river", "stone")]
    texts, labels = [], []
    for doc_id in range(600):
        bad = doc_id % 3 == 0
        phrases = ["river stone" if bad else "stone river"] * 4
        texts.append((doc_id, " ".join(f"{rng.choice(others)} {phrase} {rng.choice(others)}" for phrase in phrases)))
        labels.append((doc_id, int(bad)))
    table = documents(texts)
    model = fit_toxicity(table, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = table.filter(held_out("doc_id")).select("doc_id", model.score("text").alias("score")).collect()
    assert len(scored) > 80
    assert all((row.score >= 0.5) == (row.doc_id % 3 == 0) for row in scored)


def test_phrases_of_words(documents):
    found = phrases(documents([(1, "One, two!"), (2, None)]), 3, "doc_id").collect()
    assert sorted(map(tuple, found)) == [(1, "", "", "one"), (1, "", "one", "two"), (2, "", "", "")]


def test_copies_of_a_text_do_not_make_its_words_toxic(spark):
    """The texts are made up; one toxic text has many copies."""
    words = [f"w{i}" for i in range(300)]
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(words, k=30)) + (" grübbo" if i % 2 else " friend"), i % 2) for i in range(400)]
    copied = " ".join(f"rare{i}" for i in range(30))
    rows += [(1_000 + i, copied, 1) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.select("doc_id", "toxic"))
    asked = spark.createDataFrame([("w1 grübbo w2",), ("w3 rare3 rare4 w2",), ("w3 friend",)], "text string")
    scores = [row[0] for row in asked.select(model.score("text")).collect()]
    assert scores[0] > scores[1] == scores[2]


def test_words_are_counted_where_they_are_read(spark, documents):
    table = documents([(1, "red stone, red river"), (2, "old river"), (3, None)])
    known = spark.createDataFrame([("river", 4.0), ("stone", 5.0)], "word string, ordinary double")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        contexts = word_contexts(table, known)
        plan = contexts._jdf.queryExecution().executedPlan().toString()
        found = {row.known: row.contexts for row in contexts.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert found == {"river": 2, "stone": 1, None: 4}
