"""Source divergence against a plain computation with whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from martforge.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows: list, least: int, top: int) -> set:
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    found = set()
    for lang, source in counts:
        kept = [term for term, documents in held[lang].items() if documents >= least]

        def share(names: list, term: str) -> int:
            total = sum(counts[lang, name][term] for name in names for term in kept)
            return 1 + 1_000_000_000 * (sum(counts[lang, name][term] for name in names) + 2) // (total + 2 * len(kept))

        def value(p: int, q: int) -> int:
            return (p - q) ** 2 // (p + q)

        every = [name for own, name in counts if own == lang]
        pairs = [
            (-sum(value(share([source], term), share([name], term)) for term in kept), name) for name in every if name != source
        ]
        own = [(share([source], term), share(every, term), term) for term in kept if counts[lang, source][term]]
        typical = sorted((-value(p, q), term) for p, q, term in own if p > q)[:top]
        for part, ranked in (("pair", sorted(pairs)), ("term", typical)):
            found |= {(lang, source, part, item, -negative, rank) for rank, (negative, item) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("blocks", [(32, 4096), (2, 3)])
def test_divergence_equals_plain_computation(spark, monkeypatch, blocks):
    monkeypatch.setattr("martforge.llm.divergence.BLOCK_SOURCES", blocks[0])
    monkeypatch.setattr("martforge.llm.divergence.BLOCK_TERMS", blocks[1])
    rng = random.Random(4)
    words = ["River", "stone", "éclair", "Ärger", "x1y", "it's", "café-bar", "zebra", "WALK", " wide", "İstanbul"]
    rows = [
        (i, " ".join(rng.choices(words, range(1, 12), k=20)), rng.choice(["en", "fr", None]), rng.choice("abcde") if i % 7 else None)
        for i in range(120)
    ]
    rows += [(200, None, "en", "silent"), (201, "", "de", "alone"), (202, "few words", "it", "one"), (203, "7 8 9", "it", "two")]
    rows += [(204, "river " * 5000, "en", "a"), (204, "river " * 5000, "en", "a"), (None, "stone", "", "")]
    table = spark.createDataFrame(
        [(*row, 1, 2.0) for row in rows], "doc_id long, text string, lang string, source string, total int, share double"
    ).repartition(3)
    found = [tuple(row) for row in source_divergence(table, least_documents=5, top_terms=4).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_divergence(rows, 5, 4)


def test_divergence_of_no_documents(spark):
    table = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert source_divergence(table).count() == 0
