"""Training sequences as packed rows of token ids.

Each task tokenizes its documents, cuts those longer than a sequence and packs
the pieces by best fit, longest first. A segment tree over free capacities finds
the fullest sequence that a piece still fits in. Nothing is shuffled, and a task holds
only so many pieces at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.tokens import ADDED_TOKENS, WordTokenizer, read_ranks

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# Pieces that a task packs together.
WINDOW_PIECES = 8_192


class CapacityTree:
    """Open bins by free capacity, with a segment tree over the capacities."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_: int, free: int) -> None:
        self.bins[free].append(bin_)
        self._count(free, 1)

    def _count(self, free: int, change: int) -> None:
        node = free + self.size
        while node:
            self.counts[node] += change
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return a bin with the least free capacity of at least ``need``, if there is one."""
        counts, node = self.counts, need + self.size
        while not counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node *= 2
            if not counts[node]:
                node += 1
        free = node - self.size
        self._count(free, -1)
        return self.bins[free].pop(), free


def best_fit(lengths: list[int], capacity: int, order: list[int], bins: list[list[int]]) -> list[list[int]]:
    """Put the items of ``order`` into ``bins`` one by one, each where it leaves the least space."""
    tree = CapacityTree(capacity)
    for place, items in enumerate(bins):
        tree.add(place, capacity - sum([lengths[item] for item in items]))
    for item in order:
        found = tree.take(lengths[item])
        if found is None:
            found = len(bins), capacity
            bins.append([])
        bins[found[0]].append(item)
        tree.add(found[0], found[1] - lengths[item])
    return bins


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces. All but the first are full."""
    first = length % most or min(length, most)
    return [(0, first), *((start, most) for start in range(first, length, most))]


def packed_sequences(
    documents: DataFrame, ranks_path: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Pack all documents into rows of ``sequence_tokens`` ids.

    Returns ``sequence_id, doc_ids, pieces, token_ids, segment_ends, positions``. ``token_ids`` is
    a matrix row of little-endian unsigned 16-bit ids, with zeros behind the last
    segment. ``segment_ends`` are the cumulative segment lengths, from 0.
    ``positions``, in the same form as the ids, begin at 0 in each segment.
    ``doc_ids`` and ``pieces`` name each segment's document and piece, so that every text can be put together again.

    Each document ends with id 0. NULL texts count as empty, and are a segment of
    that one id. Rows with equal or NULL ids are packed like any others.
    """
    ranks = read_ranks(ranks_path)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(ranks, ADDED_TOKENS)
        next_id = TaskContext.get().partitionId() << 40
        held: list[tuple[int | None, int, np.ndarray]] = []

        def rows() -> Iterator[pd.DataFrame]:
            nonlocal next_id
            lengths = [len(ids) for _, _, ids in held]
            order = sorted(range(len(held)), key=lambda item: -lengths[item])
            bins = best_fit(lengths, sequence_tokens, order, [])
            for at in range(0, len(bins), 512):
                found = []
                for items in bins[at:at + 512]:
                    ids, positions = np.zeros((2, sequence_tokens), "<u2")
                    ends = [0, *np.cumsum([lengths[item] for item in items]).tolist()]
                    for item, start, end in zip(items, ends, ends[1:]):
                        ids[start:end] = held[item][2]
                        positions[start:end] = np.arange(end - start)
                    found.append((
                        next_id, [held[item][0] for item in items], [held[item][1] for item in items],
                        ids.tobytes(), ends, positions.tobytes(),
                    ))
                    next_id += 1
                yield pd.DataFrame(
                    found, columns=["sequence_id", "doc_ids", "pieces", "token_ids", "segment_ends", "positions"]
                )
            held.clear()

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                ids = np.frombuffer(tokenizer.ids(text or ""), "<u4")
                ids = np.append(ids, END_OF_TEXT).astype("<u2")
                doc_id = None if pd.isna(doc_id) else doc_id
                for piece, (start, length) in enumerate(cut(len(ids), sequence_tokens)):
                    held.append((doc_id, piece, ids[start:start + length]))
                    if len(held) >= WINDOW_PIECES:
                        yield from rows()
        if held:
            yield from rows()

    id_type = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        pack,
        f"sequence_id long, doc_ids array<{id_type}>, pieces array<int>, token_ids binary,"
        " segment_ends array<int>, positions binary",
    )
