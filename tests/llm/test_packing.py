"""Token sequences and packing by exact round trip."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from martforge.llm.packing import crossover, evolve, longest_first, lower_bound, pack_documents
from martforge.llm.sequences import CapacityTree, best_fit, cut, packed_sequences
from martforge.llm.tokens import ADDED_TOKENS, WordTokenizer, read_ranks

TEXTS = [
    "", None, "a", "It's 12 o'clock.", "a  b", "a \n b", " x", "x ", "a\n\n b", "  a", "　日本 語", "<|endoftext|> a", "one  two<|endoftext|><|endoftext|> three<|endoftext|>",
    "tab\t b \t c", "Füße und Käse " * 900, "long " * 5000, "z" * 9000,
]


@pytest.fixture(scope="module")
def expected_ids():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_the_full_tokenizer(expected_ids):
    own = WordTokenizer(read_ranks(), ADDED_TOKENS)
    for text in TEXTS * 2:
        assert np.frombuffer(own.ids(text or ""), "<u4").tolist() == expected_ids(text)


def test_sequences_give_back_every_text(documents, expected_ids):
    rows = list(enumerate(TEXTS))
    pieces: dict = {}
    for row in packed_sequences(documents(rows), sequence_tokens=512).collect():
        ids, positions = np.frombuffer(row.token_ids, "<u2"), np.frombuffer(row.positions, "<u2")
        assert len(ids) == len(positions) == 512
        for doc_id, piece, start, end in zip(row.doc_ids, row.pieces, row.segment_ends, row.segment_ends[1:]):
            assert positions[start:end].tolist() == list(range(end - start))
            pieces[doc_id, piece] = ids[start:end].tolist()
    for doc_id, text in rows:
        own = [pieces[key] for key in sorted(pieces) if key[0] == doc_id]
        assert sum(own, []) == expected_ids(text) + [0]


def test_plan_is_gapless_and_lossless(documents, expected_ids):
    rows = [*enumerate(TEXTS), (None, "no id"), (2, "a")]
    found = pack_documents(documents(rows), sequence_tokens=512).collect()
    sequences: dict = {}
    for row in found:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 512
    assert len(sequences) == -(-sum(row.length for row in found) // 512)
    for doc_id, text in rows[:2] + rows[3:-1]:
        ids = np.array(expected_ids(text) + [0], "<u4")
        own = sorted((row for row in found if row.doc_id == doc_id), key=lambda row: row.piece)
        assert sum(row.length for row in own) == len(ids)
        assert all(row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length].tobytes()) for row in own)
        assert all(row.length == 512 for row in own[1:])


def test_empty_tables(documents):
    empty = documents([(1, "a")]).filter("false")
    assert packed_sequences(empty).count() == pack_documents(empty).count() == 0


def test_capacity_tree_takes_the_tightest_bin():
    rng, tree, free = random.Random(0), CapacityTree(100), {}
    for bin_ in range(400):
        free[bin_] = rng.randint(0, 100)
        tree.add(bin_, free[bin_])
        need = rng.randint(1, 100)
        fits = [value for value in free.values() if value >= need]
        taken = tree.take(need)
        assert (taken[1] if taken else None) == min(fits, default=None)
        if taken:
            assert free.pop(taken[0]) == taken[1]


@pytest.mark.parametrize("length", [1, 7, 8, 9, 16, 17])
def test_cut_pieces_cover_a_document(length):
    pieces = cut(length, 8)
    assert [start for start, _ in pieces] == [0, *np.cumsum([size for _, size in pieces])[:-1]]
    assert sum(size for _, size in pieces) == length
    assert all(size == 8 for _, size in pieces[1:])


def test_evolution_keeps_every_item_and_improves():
    # Triples that fill bins exactly, on which best fit alone does badly.
    rng = np.random.default_rng(5)
    first = rng.integers(26, 47, 40)
    second = rng.integers(26, 74 - first)
    lengths = np.concatenate([first, second, 100 - first - second]).tolist()
    start = longest_first(lengths, 100)
    best = evolve(lengths, 100, [start], lower_bound(np.array(lengths), 100), 1)
    child = crossover(lengths, 100, start, best, rng)
    for solution in (start, best, child):
        assert sorted(item for items in solution for item in items) == list(range(120))
        assert max(sum(lengths[item] for item in items) for items in solution) <= 100
    assert 40 == lower_bound(np.array(lengths), 100) <= len(best) <= len(start)
    assert best_fit([60, 60, 60], 100, [0, 1, 2], []) == [[0], [1], [2]]
    assert lower_bound(np.array([60, 60, 60]), 100) == 3
