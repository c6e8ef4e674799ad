"""Token ids of texts, from the rank file of a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from pathlib import Path

import numpy as np
import tiktoken

FILE_NAME = "byte_bpe_50k.tiktoken"
# How this vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Beside a space with more white space after it, words can't be tokenized one by one.
WIDE_SPACE = re.compile(r" \s")
MOST_WORDS = 600_000
# Tokens that this vocabulary adds to those of the rank file. In a text, each stands for its id.
ADDED_TOKENS = {"<|endoftext|>": 50_256}


def read_ranks(path: str | None = None) -> bytes:
    """The vocabulary, to be sent to the tasks; by default from the folder ``$TOKENIZER_DIR``."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], FILE_NAME)).read_bytes()


class WordTokenizer:
    """Tokenizes each word with its leading space once per task.

    The split above never joins what stands before a single space with what
    follows. So a text's ids are those of its words, one after the other. Texts
    with wider gaps are tokenized as a whole. A text is cut at ``added`` tokens first, and
    each part between them is tokenized as a text of its own.
    """

    def __init__(self, ranks: bytes, added: dict[str, int] | None = None):
        lines = (line.split() for line in ranks.splitlines())
        merges = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens={}, mergeable_ranks=merges)
        self.opens_word = np.zeros(max(merges.values()) + 1, bool)
        self.opens_word[[rank for token, rank in merges.items() if token.startswith(b" ")]] = True
        self.sizes = np.zeros(len(self.opens_word), np.int64)
        self.sizes[list(merges.values())] = list(map(len, merges))
        self.words: dict[str, bytes] = {}
        self.added = {token: np.array([id_], "<u4").tobytes() for token, id_ in (added or {}).items()}
        self.cuts = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if added else None

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if self.cuts and self.cuts.search(text):
            return b"".join(self.added.get(part) or self._ids(part) for part in self.cuts.split(text) if part)
        return self._ids(text)

    def _ids(self, text: str) -> bytes:
        if WIDE_SPACE.search(text):
            return self.encode(text)
        begin, *words = text.split(" ")
        known = list(map(self.words.get, words))
        if None in known:
            if len(self.words) > MOST_WORDS:
                self.words = {}
            # New words are tokenized together; each one's ids begin with the one that holds its space.
            places = [place for place, ids in enumerate(known) if ids is None]
            new = list(dict.fromkeys([words[place] for place in places]))
            found = self.encode(" " + " ".join(new))
            starts = (4 * np.flatnonzero(self.opens_word[np.frombuffer(found, "<u4")])).tolist()
            for word, start, end in zip(new, starts, [*starts[1:], len(found)], strict=True):
                self.words[word] = found[start:end]
            for place in places:
                known[place] = self.words[words[place]]
        return self.encode(begin) + b"".join(known)
