"""Passages that repeat across documents, found by automata of recurring phrases.

Every run of ``WINDOW_WORDS`` words has an anchor, the shorter phrase in it with the smallest hash.
Documents that share a run share its anchor. So only text around anchors that several
documents hold is looked at more closely. Such passages are dealt out by anchor. Each shard
compiles the runs of its passages into Aho-Corasick automata over words, and streams
the passages through them, which finds every occurrence of every run by its exact words.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.tables import store
from martforge.llm.wordbytes import MULTIPLIER, pieces

WINDOW_WORDS = 13
ANCHOR_WORDS = 8
# Distinct passages that a task gathers before they go out.
MOST_PASSAGES = 200_000
# Passages whose runs one automaton holds, unless a single anchor has more.
SHARD_PASSAGES = 20_000
NO_ID = 2**63 - 1


def blocks(text: bytes | None) -> Iterator[tuple[int, list[bytes]]]:
    """A text's words in blocks, each with its first word's position. Every run of words lies in exactly one block."""
    start, tail = 0, []
    for piece in pieces(text):
        words = tail + piece.split()
        yield start, words
        tail = words[1 - WINDOW_WORDS:]
        start += len(words) - len(tail)


class PhraseHashes:
    """Hashes of all phrases of a text at once, from prefix sums over its bytes."""

    def __init__(self):
        self.weights = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _reach(self, size: int) -> None:
        if size > len(self.powers):
            size = 1 << size.bit_length()
            self.powers = np.cumprod(np.full(size, MULTIPLIER, np.uint64))
            self.inverses = np.cumprod(np.full(size, pow(MULTIPLIER, -1, 2**64), np.uint64))

    def anchors(self, line: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The anchor of each run of ``WINDOW_WORDS`` words, and where each run begins and ends.

        The words of ``line`` are joined by single spaces.
        """
        codes = np.frombuffer(line, np.uint8)
        self._reach(len(codes) + 1)
        spaces = np.flatnonzero(codes == 32)
        begin, end = np.append(0, spaces + 1), np.append(spaces, len(codes))
        if len(begin) < WINDOW_WORDS:
            return (np.zeros(0, np.int64),) * 3
        sums = np.append(np.uint64(0), np.cumsum(self.weights[codes] * self.powers[:len(codes)]))
        first = begin[:len(begin) - ANCHOR_WORDS + 1]
        lowest = (sums[end[ANCHOR_WORDS - 1:]] - sums[first]) * self.inverses[first]
        lowest ^= lowest >> np.uint64(32)
        lowest *= np.uint64(MULTIPLIER)
        lowest ^= lowest >> np.uint64(29)
        covered, width = 1, WINDOW_WORDS - ANCHOR_WORDS + 1
        while covered < width:
            step = min(covered, width - covered)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            covered += step
        return lowest.view(np.int64), begin[:len(lowest)], end[WINDOW_WORDS - 1:]


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document's number of words, their digest and its anchors."""
    hashes = PhraseHashes()
    for batch in batches:
        rows = []
        for text in batch["text"]:
            count, digest, found = 0, hashlib.sha256(), [np.zeros(0, np.int64)]
            for start, words in blocks(text):
                line = b" ".join(words)
                anchor = hashes.anchors(line)[0]
                found.append(anchor[np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)]])
                new = words[count - start:]
                digest.update(line if not count else b" " + b" ".join(new) if new else b"")
                count += len(new)
            rows.append((count, digest.hexdigest(), np.unique(np.concatenate(found))))
        table = pd.DataFrame(rows, columns=["n_words", "words_sha256", "anchors"])
        yield pd.concat([batch[["own_id", "text_hash", "key"]].reset_index(drop=True), table], axis=1)


def _recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted partition whose anchor stands beside an equal one.

    At the ends of a batch the neighbour is unknown, and a row too many only costs a closer look.
    """
    for batch in batches:
        anchor = batch.column("anchor").to_numpy()
        same = np.concatenate([[True], anchor[1:] == anchor[:-1], [True]])
        yield batch.filter(pa.array(same[1:] | same[:-1]))


def deflated(text: str) -> Column:
    """Texts as they are shuffled and stored, in less room than Spark's own fast compression leaves them."""

    @F.pandas_udf("binary")
    def deflate(texts: pd.Series) -> pd.Series:
        return texts.map(zlib.compress, na_action="ignore")

    return deflate(text)


def name(words: bytes) -> bytes:
    """A short name of a passage, by which its occurrences find what is known of it."""
    return hashlib.md5(words).digest()


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stretches of each document whose runs share a recurring anchor, as words."""
    hashes = PhraseHashes()
    for batch in batches:
        rows = []
        for own_id, text_hash, text, recurring in batch.itertuples(index=False):
            recurring = np.sort(recurring)
            for start, words in blocks(zlib.decompress(text)):
                line = b" ".join(words)
                anchor, begin, end = hashes.anchors(line)
                if not len(anchor):
                    continue
                first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
                last = np.append(first[1:], len(anchor)) - 1
                place = np.minimum(np.searchsorted(recurring, anchor[first]), len(recurring) - 1)
                known = recurring[place] == anchor[first]
                first, last = first[known], last[known]
                for run, value, left, right in zip(
                    (start + first).tolist(), anchor[first].tolist(), begin[first].tolist(), end[last].tolist()
                ):
                    words = line[left:right]
                    rows.append((own_id, text_hash, run, value, name(words), words))
        if rows:
            yield pd.DataFrame(rows, columns=["own_id", "text_hash", "start", "anchor", "passage", "words"])


def _distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's distinct passages, with the smallest and largest document that holds each."""
    held: dict[bytes, list] = {}

    def flush() -> pd.DataFrame:
        rows = pd.DataFrame(list(held.values()), columns=["anchor", "words", "first_id", "last_id"])
        held.clear()
        return rows

    for batch in batches:
        for anchor, words, own_id in batch.itertuples(index=False):
            known = held.setdefault(words, [anchor, words, own_id, own_id])
            if own_id < known[2]:
                known[2] = own_id
            elif own_id > known[3]:
                known[3] = own_id
        if len(held) > MOST_PASSAGES:
            yield flush()
    if held:
        yield flush()


def first_documents(passages: list[tuple[bytes, int]]) -> list[list[int]]:
    """For each run of each passage, the smallest document id of any passage that holds it.

    ``passages`` are words and the smallest id of a document that holds them all.
    """
    numbers: dict[bytes, int] = {}
    sequences = [tuple([numbers.setdefault(word, len(numbers)) for word in words.split(b" ")]) for words, _ in passages]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for place in sorted(range(len(passages)), key=lambda place: passages[place][1]):
        sequence = sequences[place]
        for start in range(len(sequence) - WINDOW_WORDS + 1):
            run = sequence[start:start + WINDOW_WORDS]
            if run not in automaton:
                automaton.add_word(run, place)
    automaton.make_automaton()
    # All runs have the same length, so exactly one ends at each word from the first run's end on.
    return [[passages[place][1] for _, place in automaton.iter(sequence)] for sequence in sequences]


def _locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compile a shard's recurring passages and stream them through the automata.

    The rows are sorted by anchor, and an anchor's passages belong to one automaton.
    """

    def result(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        # Tasks that found the same passage each sent it.
        rows = rows.sort_values(["anchor", "words", "first_id"], ignore_index=True)
        words, last_id = rows["words"].to_numpy(), rows["last_id"].to_numpy()
        begins = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        rows = rows.iloc[begins].assign(last_id=np.maximum.reduceat(last_id, begins))
        anchor, first_id = rows["anchor"].to_numpy(), rows["first_id"].to_numpy()
        begins = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        sizes = np.diff(np.append(begins, len(rows)))
        # Runs that only one document holds don't recur. A passage that is alone with its anchor
        # recurs as a whole, and only those that differ around the same anchor need a search.
        recurs = np.minimum.reduceat(first_id, begins) < np.maximum.reduceat(rows["last_id"].to_numpy(), begins)
        alone = rows[np.repeat(recurs & (sizes == 1), sizes)]
        if len(alone):
            runs = alone["words"].map(lambda words: words.count(b" ") + 2 - WINDOW_WORDS)
            firsts = [[first] * count for first, count in zip(alone["first_id"].tolist(), runs.tolist())]
            yield pd.DataFrame({"passage": alone["words"].map(name).to_numpy(), "firsts": firsts})
        rows = rows[np.repeat(recurs & (sizes > 1), sizes)]
        if len(rows):
            firsts = first_documents(list(zip(rows["words"], rows["first_id"].tolist())))
            yield pd.DataFrame({"passage": rows["words"].map(name).to_numpy(), "firsts": firsts})

    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < SHARD_PASSAGES:
            continue
        rows = pd.concat(held)
        last = int(rows["anchor"].searchsorted(rows["anchor"].iloc[-1]))
        if last:
            yield from result(rows.iloc[:last])
        held = [rows.iloc[last:]]
    if held:
        yield from result(pd.concat(held))


def _kept_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What is left of each text without the runs that begin at ``runs``."""
    for batch in batches:
        rows = []
        for own_id, text_hash, text, runs in batch.itertuples(index=False):
            words = [word for piece in pieces(zlib.decompress(text)) for word in piece.split()]
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs, 1)
            np.add.at(change, runs + WINDOW_WORDS, -1)
            removed = np.cumsum(change)[:-1] > 0
            kept = b" ".join([words[place] for place in np.flatnonzero(~removed)])
            edges = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]).astype(np.int8)))
            rows.append((own_id, text_hash, int(removed.sum()), edges.reshape(-1, 2).tolist(), kept))
        yield pd.DataFrame(rows, columns=["own_id", "text_hash", "n_removed", "spans", "kept_text"])


def repeated_passages(documents: DataFrame) -> DataFrame:
    """What each document repeats of documents with smaller ids.

    Returns ``doc_id, n_words, n_removed, spans, kept_text, kept_sha256``. A run of ``WINDOW_WORDS`` words is
    repeated if it also stands in a document with a smaller id, and ``spans`` are the
    stretches of words that such runs cover, from the first word to behind the last. ``kept_sha256`` is the digest of
    the other words, joined by single spaces. ``kept_text`` has them where words were removed, and is NULL where none were.

    Ids are whole numbers. Rows without an id come after all others. Rows that share an id, or have none,
    keep what they share. NULL texts have no words. Other columns are not used.
    """
    own_id: Column = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    texts = documents.select(
        own_id.alias("own_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"),
        # Finds a row's anchors again. Rows that share it get each other's too, which only costs a closer look.
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("key"),
    )
    summaries = store(
        texts.mapInPandas(
            _summaries, "own_id long, text_hash long, key long, n_words long, words_sha256 string, anchors array<long>"
        ),
        "phrase-anchors",
    )
    # Sorting by document as well spreads an anchor that many documents hold over several tasks.
    recurring = (
        summaries.select(F.explode("anchors").alias("anchor"), "key")
        .repartitionByRange("anchor", "key").sortWithinPartitions("anchor")
        .mapInArrow(_recurring, "anchor long, key long")
        .groupBy("key").agg(F.collect_list("anchor").alias("recurring"))
    )
    row = ["own_id", "text_hash"]
    touched = store(
        texts.withColumn("text", deflated("text")).join(recurring.hint("shuffle_hash"), "key").select(*row, "text", "recurring"),
        "repeating-texts",
    )
    passages = store(
        touched.mapInPandas(
            _passages, "own_id long, text_hash long, start long, anchor long, passage binary, words binary"
        ),
        "passages",
    )
    located = store(
        passages.select("anchor", "words", "own_id")
        .mapInPandas(_distinct, "anchor long, words binary, first_id long, last_id long")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInPandas(_locate, "passage binary, firsts array<long>"),
        "located-passages",
    )
    repeated = F.expr("transform(filter(sequence(0, size(firsts) - 1), i -> firsts[i] < own_id), i -> start + i)")
    removed = (
        passages.select(*row, "start", "passage").join(located, "passage")
        .select(*row, repeated.alias("runs")).filter(F.size("runs") > 0)
        .groupBy(*row).agg(F.flatten(F.collect_list("runs")).alias("runs"))
    )
    changed = (
        touched.select(*row, "text").join(removed.hint("shuffle_hash"), row)
        .mapInPandas(
            _kept_words, "own_id long, text_hash long, n_removed long, spans array<array<int>>, kept_text binary"
        )
        .withColumn("kept_sha256", F.sha2("kept_text", 256)).dropDuplicates(row)
    )
    return summaries.drop("anchors").join(changed, row, "left").select(
        F.when(F.col("own_id") != NO_ID, F.col("own_id")).cast(dict(documents.dtypes)["doc_id"]).alias("doc_id"),
        "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("spans", F.array().cast("array<array<int>>")).alias("spans"),
        F.col("kept_text").cast("string").alias("kept_text"),
        F.coalesce("kept_sha256", "words_sha256").alias("kept_sha256"),
    )
