"""Words as flat byte arrays, so that features of many words are hashed at once in numpy.

Every word is framed by a start and an end byte, and all words of a call lie in
one array. A sub-string's hash comes from prefix sums, so any piece of any word
costs the same, however long the word is.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np

START, END = b"\x02", b"\x03"
# An odd multiplier, so that it has an inverse modulo 2^64.
MULTIPLIER = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


class WordBytes:
    """Framed words in one array: ``word`` is each byte's word, ``first`` each word's offset."""

    def __init__(self, words: list[bytes]):
        joined = b"".join([START + word + END for word in words])
        self.codes = np.frombuffer(joined, np.uint8)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        self.first = np.cumsum(self.sizes) - self.sizes
        self.word = np.repeat(np.arange(len(words)), self.sizes)
        n = len(self.codes)
        scrambled = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
        powers = np.cumprod(np.full(n + 1, MULTIPLIER, np.uint64)) if n else np.ones(1, np.uint64)
        inverse = np.uint64(pow(MULTIPLIER, -1, 2**64))
        self._inverse_powers = np.cumprod(np.full(n + 1, inverse, np.uint64))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scrambled[self.codes] * powers[:n])])

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges ``[begin, end)``, equal wherever their bytes are equal."""
        value = (self._sums[end] - self._sums[begin]) * self._inverse_powers[begin]
        value ^= value >> np.uint64(32)
        value *= MIX
        return value ^ (value >> np.uint64(29))


SPACE = re.compile(rb"[\x20\x09-\x0d]")
GROUP_BYTES = 1 << 20
# White space that no number reaches over. A text that has none for long is cut at any.
GAP = re.compile(rb"(?<=[^\x20\x09-\x0d0-9()+/-])[\x20\x09-\x0d](?=[^\x20\x09-\x0d0-9()+/-]+[\x20\x09-\x0d])")
GAP_BYTES = 1 << 16


def pieces(text: bytes | None) -> Iterator[bytes]:
    """A text in pieces of about a megabyte, cut at white space and not within numbers of several words."""
    at, text = 0, text or b""
    while at < len(text):
        cut, reach = None, at + GROUP_BYTES
        if len(text) > reach:
            cut = GAP.search(text, reach, reach + GAP_BYTES) or SPACE.search(text, reach)
        end = cut.start() if cut else len(text)
        yield text[at:end]
        at = end


def word_groups(texts: Iterable[bytes | None], lower: bool) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """All words of a batch of texts in groups of about a megabyte, each with its words' rows.

    Words are runs of bytes other than ASCII white space. A long text is split
    over several groups, at white space, so memory doesn't follow its length.
    NULL counts as empty.
    """
    words: list[bytes] = []
    rows, counts, size = [], [], 0
    for row, text in enumerate(texts):
        for piece in pieces(text):
            found = (piece.lower() if lower else piece).split()
            words += found
            rows.append(row)
            counts.append(len(found))
            size += len(piece)
            if size >= GROUP_BYTES:
                yield words, np.repeat(rows, counts)
                words, rows, counts, size = [], [], [], 0
    if rows:
        yield words, np.repeat(rows, counts)


class WordTable:
    """Figures of each distinct word, computed once per task while memory allows."""

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], most_words: int = 400_000):
        self.compute, self.most_words = compute, most_words
        self.places: dict[bytes, int] = {}
        self.figures: np.ndarray | None = None

    def rows(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place, and the figures by place."""
        if len(self.places) > self.most_words:
            self.places, self.figures = {}, None
        places = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(places < 0)
        if len(missing) or self.figures is None:
            unknown = [words[i] for i in missing]
            new = list(dict.fromkeys(unknown))
            figures = self.compute(new)
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.figures = figures if self.figures is None else np.concatenate([self.figures, figures])
            places[missing] = np.fromiter(map(self.places.__getitem__, unknown), np.int64, len(unknown))
        return places, self.figures
