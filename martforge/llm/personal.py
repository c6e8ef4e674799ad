"""Personal data in texts: patterns with checks, and a linear-chain conditional random field.

Four kinds have a strict form and are found by pattern: email and IP addresses,
card numbers with a valid check digit, and phone numbers with a country code. The
random field adds what has no such form: phone numbers without a country code,
national ids and account numbers. It sees only the shapes of a word and its
neighbours, so a small table of labelled sentences is enough to train it. Tags are decoded by the
Viterbi algorithm for many sentences at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from importlib.resources import files
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.wordbytes import WordTable, word_groups

PATTERN_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("phone_number", "national_id", "account")
TAGS = ("", *LEARNED_KINDS)

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number can only begin where its run of digits does; saying so keeps long runs from being tried again and again.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0d]+")

SENTENCE_WORDS = 128
TRAINING_STEPS = 400
LEARNING_RATE = 0.5
PENALTY = 2e-3


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Strict matches as kind, start and end, by kind and then start."""
    spans, free = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        before = text[free:match.start()]
        start = free + len(before.rstrip(LOCAL_PART))
        # A later address can't reach back over this one's "@".
        free = match.start() + 1
        if start < match.start():
            spans.append(("email", start, match.end()))
            free = match.end()
    if not DIGIT.search(text):
        return spans
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for kind, pattern in (("card", CARD), ("phone", PHONE)):
        for match in pattern.finditer(text):
            digits = "".join(DIGIT.findall(match[0]))
            if 8 <= len(digits) <= 15 if kind == "phone" else 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((kind, *match.span()))
    return spans


CLASSES = bytes(
    ord("9") if 48 <= code < 58 else ord("A") if 65 <= code < 91 else ord("a") if 97 <= code < 123 or code > 127 else code
    for code in range(256)
)
LETTERS, RUN = re.compile(rb"[Aa]+"), re.compile(rb"9+")


def shapes(word: bytes) -> tuple[bytes, bytes]:
    """A word's fine shape, with digits counted up to 5, 10 and more, and its coarse one, with runs as one."""
    plain = LETTERS.sub(b"a", word.translate(CLASSES).strip(b".,;:!?\"'"))
    if b"9" not in plain:
        return b"", b""
    fine = RUN.sub(lambda run: b"9" * min(len(run[0]), 5) if len(run[0]) < 10 else b"N", plain)
    return fine, RUN.sub(b"9", plain)


@dataclass
class RandomField:
    """Weights by feature and tag. ``places`` has a feature's row, by role and shape."""

    places: dict[tuple[str, bytes], int]
    weights: np.ndarray
    moves: np.ndarray

    @staticmethod
    def features(word: bytes, role: str) -> list[tuple[str, bytes]]:
        fine, coarse = shapes(word)
        return [(role, b""), (role + " fine", fine), (role + " coarse", coarse)]

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """What each word adds to the tag scores of itself, of the word after it and of the one before it."""
        known: dict[tuple[bytes, bytes], np.ndarray] = {}
        scores = np.empty((len(words), 3 * len(TAGS)))
        for row, word in enumerate(words):
            shape = shapes(word)
            if shape not in known:
                known[shape] = np.concatenate([
                    self.weights[[self.places[x] for x in self.features(word, role) if x in self.places]].sum(axis=0)
                    for role in ("own", "before", "after")
                ])
            scores[row] = known[shape]
        return scores

    def decode(self, scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Best tags by Viterbi, for all sentences in step. ``scores`` has a row for each word."""
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
        came_from = np.zeros(scores.shape, np.int8)
        best = scores[starts].copy()
        for step, count in enumerate(active[1:], 1):
            options = best[:count, :, None] + self.moves
            came_from[starts[:count] + step] = options.argmax(axis=1)
            best[:count] = options.max(axis=1) + scores[starts[:count] + step]
        tags = np.zeros(len(scores), np.int8)
        current = best.argmax(axis=1)
        for step in range(len(active) - 1, -1, -1):
            at = starts[: active[step]] + step
            tags[at] = current[: active[step]]
            current[: active[step]] = came_from[at, current[: active[step]]]
        return tags


def read_examples(lines: list[str]) -> list[tuple[list[bytes], list[int]]]:
    """Labelled sentences as words and tags; ``[kind words]`` marks personal data."""
    examples = []
    for line in lines:
        words, tags = [], []
        for part in re.split(r"(\[[a-z_]+ [^]]+\][^ ]*)", line):
            marked = re.fullmatch(r"\[([a-z_]+) ([^]]+)\]([^ ]*)", part)
            own = ((marked[2] + marked[3]) if marked else part).encode().split()
            words += own
            tags += [TAGS.index(marked[1]) if marked else 0] * len(own)
        examples.append((words, tags))
    return examples


DIGIT_BYTE = re.compile(rb"[0-9]")


@cache
def packaged_field() -> RandomField:
    """The field trained on the sentences that come with this package."""
    return train_field(files(__package__).joinpath("personal_examples.txt").read_text(encoding="utf-8").splitlines())


def train_field(lines: list[str]) -> RandomField:
    """Train on labelled sentences by gradient ascent on their likelihood, with a penalty on large weights."""
    examples = [example for example in read_examples(lines) if example[0]]
    places: dict[tuple[str, bytes], int] = {}
    longest = max(len(words) for words, _ in examples)
    count, kinds = len(examples), len(TAGS)
    used, tags = [], np.full((count, longest), -1)
    for row, (words, own) in enumerate(examples):
        tags[row, : len(own)] = own
        for at in range(len(words)):
            around = [("own", at), ("before", at - 1), ("after", at + 1)]
            for role, place in around:
                if 0 <= place < len(words):
                    for feature in RandomField.features(words[place], role):
                        used.append((row, at, places.setdefault(feature, len(places))))
    row, at, feature = np.array(used).T
    inside = tags >= 0
    weights, moves = np.zeros((len(places), kinds)), np.zeros((kinds, kinds))
    truth = (tags[:, :, None] == np.arange(kinds)).astype(float)
    true_moves = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])

    def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

    for _ in range(TRAINING_STEPS):
        scores = np.zeros((count, longest, kinds))
        np.add.at(scores, (row, at), weights[feature])
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            ahead[:, t] += log_sum(ahead[:, t - 1, :, None] + moves, 1)
        for t in range(longest - 2, -1, -1):
            onward = log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(inside[:, t + 1, None], onward, 0)
        total = log_sum(ahead[:, 0] + behind[:, 0], 1)
        chance = np.exp(ahead + behind - total[:, None, None]) * inside[:, :, None]
        pairs = np.exp(
            ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
        ) * inside[:, 1:, None, None]
        slope = np.zeros_like(weights)
        np.add.at(slope, feature, (truth - chance)[row, at])
        weights += LEARNING_RATE * (slope / 4 - PENALTY * weights)
        moves += LEARNING_RATE * ((true_moves - pairs.sum(axis=(0, 1))) / 20 - PENALTY * moves)
    return RandomField(places, weights, moves)


def _learned_words(field: RandomField, table: WordTable, texts: list[bytes]) -> dict[int, list[tuple[int, int]]]:
    """Tagged words of each text, as word number and tag."""
    tagged: dict[int, list[tuple[int, int]]] = {}
    passed = np.zeros(len(texts), np.int64)
    size = len(TAGS)
    for words, rows in word_groups(texts, lower=False):
        if not words:
            continue
        places, figures = table.rows(words)
        first = np.append(True, rows[1:] != rows[:-1])
        number = np.arange(len(words)) - np.maximum.accumulate(np.where(first, np.arange(len(words)), 0))
        ends = np.fromiter((word[-1] in b".!?" for word in words), bool, len(words))
        begins = first | np.append(True, ends[:-1])
        since = np.arange(len(words)) - np.maximum.accumulate(np.where(begins, np.arange(len(words)), 0))
        scores = figures[places, :size]
        inner = np.flatnonzero(~begins)
        scores[inner] += figures[places[inner - 1], size:2 * size]
        scores[inner - 1] += figures[places[inner], 2 * size:]
        # Long sentences are decoded in parts, which part where no number can be.
        for at in np.flatnonzero((since % SENTENCE_WORDS == 0) & ~begins).tolist():
            while at < len(words) and not begins[at] and (DIGIT_BYTE.search(words[at - 1]) or DIGIT_BYTE.search(words[at])):
                at += 1
            if at < len(words):
                begins[at] = True
        starts = np.flatnonzero(begins)
        tags = field.decode(scores, starts, np.diff(np.append(starts, len(words))))
        for at in np.flatnonzero(tags):
            tagged.setdefault(int(rows[at]), []).append((int(number[at] + passed[rows[at]]), int(tags[at])))
        passed += np.bincount(rows, minlength=len(texts))
    return tagged


def _learned_spans(text: str, words: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    """Runs of equally tagged words as spans, without the punctuation around them."""
    spans, before = [], (-2, 0)
    found = {place: match.span() for place, match in enumerate(islice(WORD.finditer(text), words[-1][0] + 1))}
    for place, tag in words:
        start, end = found[place]
        if (place - 1, tag) == before:
            start = spans.pop()[1]
        spans.append((TAGS[tag], start, end))
        before = place, tag
    trimmed = []
    for kind, start, end in spans:
        body = text[start:end]
        start += len(body) - len(body.lstrip("\"'.,;:"))
        trimmed.append((kind, start, start + len(text[start:end].rstrip(".,;:!?\"'%$&*#|"))))
    return trimmed


def find_personal_data(documents: DataFrame, field: RandomField | None = None) -> DataFrame:
    """Personal data of each row: ``doc_id, spans``, an array of ``kind, start, end, learned``.

    Positions count characters, and the end is exclusive. Spans are sorted by kind, in
    the order of ``PATTERN_KINDS`` and ``LEARNED_KINDS``, and then by start. A learned
    span that overlaps a pattern's is left out. NULL and empty texts have none.
    """
    field = field or packaged_field()

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(field.word_scores)
        for texts in batches:
            texts = [text or "" for text in texts]
            tagged = _learned_words(field, table, [text.encode() for text in texts])
            found = []
            for row, text in enumerate(texts):
                strict = pattern_spans(text)
                learned = [
                    span for span in (_learned_spans(text, tagged[row]) if row in tagged else ())
                    if span[1] < span[2] and all(span[2] <= start or end <= span[1] for _, start, end in strict)
                ]
                learned.sort(key=lambda span: (LEARNED_KINDS.index(span[0]), span[1]))
                found.append(
                    [dict(zip(("kind", "start", "end", "learned"), (*span, False))) for span in strict]
                    + [dict(zip(("kind", "start", "end", "learned"), (*span, True))) for span in learned]
                )
            yield pd.Series(found)

    spans = F.pandas_udf(find, "array<struct<kind: string, start: long, end: long, learned: boolean>>")
    return documents.select("doc_id", spans(F.col("text").cast("string")).alias("spans"))
