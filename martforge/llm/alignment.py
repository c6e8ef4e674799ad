"""Alignment of the tokens that two tokenizers make of the same texts.

Tokens of both kinds that overlap form a group, and groups meet where tokens of both kinds
end together. They are found by pointer jumping over all tokens of a batch: each token
points to the farthest token of the other kind that it overlaps, and following these
pointers in strides that double leads every token to the last one of its group.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.tables import store
from martforge.llm.tokens import WordTokenizer, read_ranks

PIECE_FILE = "piece_bpe_32k.model"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
# A text's tokens are aligned together with those of its neighbours, up to so many bytes.
BLOCK_BYTES = 1 << 20


def read_pieces(path: str | None = None) -> str:
    """Path of the piece model, by default in the folder ``$TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


class PieceTokenizer:
    """Ids by a sentencepiece model, and each id's bytes."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [self._bytes(self.model.id_to_piece(id_)) for id_ in range(self.model.get_piece_size())]
        self.sizes = np.fromiter(map(len, self.tokens), np.int64)

    @staticmethod
    def _bytes(piece: str) -> bytes:
        code = BYTE_PIECE.fullmatch(piece)
        return bytes([int(code[1], 16)]) if code else piece.replace("▁", " ").encode()

    def ids(self, text: str) -> np.ndarray | None:
        """The text's ids, unless their bytes aren't those of the text with a space before it."""
        ids = self.model.encode(text)
        same = b"".join(map(self.tokens.__getitem__, ids)) == b" " + text.encode()
        return np.array(ids, np.int64) if same else None


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of either kind, the place of its group's last ``b`` token.

    Both kinds cover the same bytes without gaps, and are given by where they end.
    """
    farthest_b = np.searchsorted(ends_b, ends_a)
    farthest_a = np.searchsorted(ends_a, ends_b)
    # Two tokens with the same end would point at each other, so the b token stays where it is.
    stays = ends_a[farthest_a] == ends_b
    count = len(ends_a)
    to = np.concatenate([count + farthest_b, np.where(stays, count + np.arange(len(ends_b)), farthest_a)])
    while True:
        further = to[to]
        if (further == to).all():
            return to[:count] - count, to[count:] - count
        to = further


def _digits(most: int) -> np.ndarray:
    """Every number below ``most`` as digits, with zero bytes before them and room for a mark."""
    width = len(str(most))
    numbers = b"".join(str(number).encode().rjust(width, b"\0") + b"\0" for number in range(most))
    return np.frombuffer(numbers, np.uint8).reshape(most, width + 1)


def _align(a: list[np.ndarray], b: list[np.ndarray], sizes_a: np.ndarray, sizes_b: np.ndarray, digits: np.ndarray) -> list[tuple]:
    """Figures of texts from their ids: groups, digest of the groups, and linked ids with how often they are linked."""
    first_a, first_b = np.cumsum([0, *map(len, a)]), np.cumsum([0, *map(len, b)])
    ids_a, ids_b = np.concatenate(a), np.concatenate(b)
    ends_a, ends_b = np.cumsum(sizes_a[ids_a]), np.cumsum(sizes_b[ids_b])
    group_a, group_b = last_of_group(ends_a, ends_b)

    # A group's ids of either kind stand together, so one sort by group puts all of them in order.
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    group = np.concatenate([2 * group_a, 2 * group_b + 1])[order]
    shown = digits[np.concatenate([ids_a, ids_b])[order]]
    goes_on = np.append(group[1:] == group[:-1], False)
    shown[:, -1] = np.where(goes_on, ord(","), np.where(group % 2 == 0, ord("|"), ord(";")))
    written = np.cumsum((shown != 0).sum(axis=1))
    stream = shown[shown != 0].tobytes()

    linked_b = np.flatnonzero(group_b == np.arange(len(ids_b)))
    linked_a = np.searchsorted(ends_a, ends_b[linked_b])
    pairs = ids_a[linked_a] << 32 | ids_b[linked_b]
    links = np.searchsorted(linked_b, first_b)
    tokens = first_a + first_b
    found = []
    for row in range(len(a)):
        begin, end = (written[token - 1] if token else 0 for token in tokens[row:row + 2])
        pair, times = np.unique(pairs[links[row]:links[row + 1]], return_counts=True)
        digest = hashlib.sha256(stream[begin:end - 1]).hexdigest()
        found.append((len(a[row]), len(b[row]), int(links[row + 1] - links[row]), digest, pair, times))
    return found


ALIGNED = ["n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"]
NOTHING = (0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))


def align_tokenizers(documents: DataFrame, ranks_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece model align in each document.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``. Tokens that end
    together are linked. A pair of ids counts as often as it is linked in all documents, and
    ``n_best`` are the links whose ``a`` id is the most frequent partner of their ``b`` id, ties included.
    ``groups_sha256`` is the digest of all groups, written as ``a1,a2|b1;a3|b2,b3``.
    NULL and empty texts, and texts that the piece model doesn't give back byte by byte, have no tokens.
    Rows that repeat an id or have none are aligned like any others.
    """
    ranks = read_ranks(ranks_path)
    with open(read_pieces(pieces_path), "rb") as file:
        model = file.read()

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, pieces = WordTokenizer(ranks), PieceTokenizer(model)
        digits = _digits(max(len(words.sizes), len(pieces.sizes)))
        for batch in batches:
            found, a, b, rows, size = [NOTHING] * len(batch), [], [], [], 0
            for row, text in enumerate(batch["text"]):
                ids = pieces.ids(text) if text else None
                if ids is not None:
                    rows.append(row)
                    a.append(np.frombuffer(words.ids(" " + text), "<u4").astype(np.int64))
                    b.append(ids)
                    size += len(text)
                if rows and (size > BLOCK_BYTES or row == len(batch) - 1):
                    for place, figures in zip(rows, _align(a, b, words.sizes, pieces.sizes, digits)):
                        found[place] = figures
                    a, b, rows, size = [], [], [], 0
            table = pd.DataFrame(found, columns=ALIGNED)
            table.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield table

    id_type = dict(documents.dtypes)["doc_id"]
    aligned = store(
        documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
            align,
            f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups_sha256 string,"
            " pairs array<long>, times array<long>",
        ),
        "alignments",
    )
    # Of two linked tokens the shorter one ends the longer one. So there are fewer pairs of ids than
    # bytes in both vocabularies, about half a million, however many documents there are.
    counts = (
        aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
        .groupBy("link.pairs").agg(F.sum("link.times").alias("count")).toArrow().to_pandas().sort_values("pairs")
    )
    pairs, count = counts["pairs"].to_numpy(np.int64), counts["count"].to_numpy(np.int64)
    highest = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, count)
    best = count == highest[pairs & 0xFFFFFFFF]

    @F.pandas_udf("n_best long, count_sum long")
    def judge(linked: pd.Series, times: pd.Series) -> pd.DataFrame:
        row = np.repeat(np.arange(len(linked)), linked.map(len))
        place = np.searchsorted(pairs, np.concatenate([*linked, NOTHING[4]]).astype(np.int64))
        times = np.concatenate([*times, NOTHING[5]]).astype(np.int64)
        sums = np.zeros((2, len(linked)), np.int64)
        np.add.at(sums[0], row, times * best[place])
        np.add.at(sums[1], row, times * count[place])
        return pd.DataFrame({"n_best": sums[0], "count_sum": sums[1]})

    return aligned.withColumn("judged", judge("pairs", "times")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "judged.*", "groups_sha256"
    )
