"""Tokenizer alignment against a plain walk over the tokens' bytes."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from martforge.llm.alignment import align_tokenizers, last_of_group

ODD = [
    None, "", " ", "  two  spaces ", "\n\ttabs\r\n", "<|endoftext|> is plain <s> text </s>", "a▁b", "ﬁne ½ Å", "é́", "日本語のテキスト。",
    "🙂🙃 emoji", "x​y", "\x00nul", "word " * 5_000, "naïve café", "　wide", "don't stop", "1234567890123", "▁", "A" * 3_000,
]


def plain_groups(text: str, vocabulary: Tokenizer, pieces: sentencepiece.SentencePieceProcessor) -> list:
    ids_a = vocabulary.encode(" " + text, add_special_tokens=False).ids
    alphabet = {char: byte for byte, char in _byte_letters().items()}
    a = [(id_, bytes(alphabet[char] for char in vocabulary.id_to_token(id_))) for id_ in ids_a]
    b = []
    for id_ in pieces.encode(text):
        piece = pieces.id_to_piece(id_)
        is_byte = len(piece) == 6 and piece.startswith("<0x")
        b.append((id_, bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    if not text or any(b"".join(part for _, part in side) != whole for side in (a, b)):
        return []
    groups, end_a, end_b, group = [], 0, 0, ([], [])
    while a or b:
        if end_a <= end_b:
            id_, part = a.pop(0)
            end_a += len(part)
            group[0].append(id_)
        else:
            id_, part = b.pop(0)
            end_b += len(part)
            group[1].append(id_)
        if end_a == end_b:
            groups.append(group)
            group = ([], [])
    return groups


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it can be printed."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {**{byte: chr(byte) for byte in shown}, **{byte: chr(256 + place) for place, byte in enumerate(hidden)}}


def test_alignment_equals_plain_walk(documents):
    rng = random.Random(3)
    letters = "aeionrst  éüß,.1\n"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(1, 300))) for _ in range(150)]
    rows = list(enumerate(texts)) + [(7, "copy"), (7, "copy"), (None, "copy")]
    folder = os.environ["TOKENIZER_DIR"]
    vocabulary = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    vocabulary.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    groups = [plain_groups(text or "", vocabulary, pieces) for _, text in rows]
    counts = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    highest: dict = {}
    for (_, b), count in counts.items():
        highest[b] = max(highest.get(b, 0), count)
    expected = []
    for (doc_id, _), found in zip(rows, groups):
        links = [(a[-1], b[-1]) for a, b in found]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        expected.append((
            doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links),
            sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links),
            hashlib.sha256(written.encode()).hexdigest() if found else "",
        ))
    result = align_tokenizers(documents(rows))
    assert result.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(map(tuple, result.collect())) == Counter(expected)


@pytest.mark.parametrize("seed", range(5))
def test_every_token_leads_to_the_end_of_its_group(seed):
    rng = np.random.default_rng(seed)
    ends_a, ends_b = (np.append(np.unique(rng.integers(1, 5_000, size)), 5_000) for size in (900, 1_500))
    common = np.intersect1d(ends_a, ends_b)
    last_b = np.searchsorted(ends_b, common)
    found_a, found_b = last_of_group(ends_a, ends_b)
    assert (found_a == last_b[np.searchsorted(common, ends_a)]).all()
    assert (found_b == last_b[np.searchsorted(common, ends_b)]).all()


def test_alignment_of_no_documents(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).count() == 0
