"""Quality scores from supervised subword embeddings.

Each word, each of its character n-grams and each immediate repeat of a word is
hashed to a learned vector. A document is the mean of its vectors, and a softmax
layer turns that mean into class probabilities. Both are trained together by
stochastic gradient descent in numpy.

With two classes the softmax depends only on the difference of its two outputs.
So after training each vector is projected to that one number, and scoring adds
up numbers instead of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.labelled import sigmoid, training_labels
from martforge.llm.wordbytes import WordBytes, WordTable, word_groups

BUCKET_BITS = 16
GRAM_SIZES = (3, 4, 5)
REPEAT = 1 << BUCKET_BITS  # the vector of a word that repeats the one before it
MOST_LABELLED_ROWS = 2_000
DIMENSIONS = 8
EPOCHS = 5
RATE = 0.5


def subword_buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and vector numbers of all whole words and character n-grams."""
    packed = WordBytes(words)
    owners, buckets = [], []
    last = packed.first + packed.sizes
    spans = [(np.arange(len(words)), packed.first, last)]
    at = np.arange(len(packed.codes))
    for size in GRAM_SIZES:
        begin = at[at + size <= last[packed.word]]
        # A gram as long as its word is the word itself.
        begin = begin[packed.sizes[packed.word[begin]] > size]
        spans.append((packed.word[begin], begin, begin + size))
    for word, begin, end in spans:
        owners.append(word)
        buckets.append((packed.hashes(begin, end) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


def _repeats(places: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rows of the words that equal the word before them in the same document."""
    return rows[1:][(places[1:] == places[:-1]) & (rows[1:] == rows[:-1])]


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document's vector numbers with their counts."""
    for batch in batches:
        for text, target in zip(batch["text"], batch["target"]):
            counts = np.zeros(REPEAT + 1)
            for words, rows in word_groups([text], lower=False):
                distinct, places, times = np.unique(np.array(words, object), return_inverse=True, return_counts=True)
                owner, bucket = subword_buckets(distinct.tolist())
                counts += np.bincount(bucket, times[owner], REPEAT + 1)
                counts[REPEAT] += len(_repeats(places, rows))
            found = np.flatnonzero(counts)
            yield pd.DataFrame({"buckets": [found], "counts": [counts[found]], "target": [target]})


@dataclass
class QualityModel:
    """``evidence`` holds, for each vector, what it adds for label 1 over label 0."""

    evidence: np.ndarray
    bias: float

    def word_evidence(self, words: list[bytes]) -> np.ndarray:
        """Summed evidence and number of vectors of each word."""
        owner, bucket = subword_buckets(words)
        return np.column_stack([
            np.bincount(owner, self.evidence[bucket], len(words)), np.bincount(owner, minlength=len(words)),
        ])

    def score(self, text: str | Column) -> Column:
        """Probability of label 1. An empty text gets the model's bias alone."""
        column = F.col(text) if isinstance(text, str) else text

        @F.pandas_udf("double")
        def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            table = WordTable(self.word_evidence)
            for texts in batches:
                total, count = np.zeros(len(texts)), np.zeros(len(texts))
                for words, rows in word_groups(texts, lower=False):
                    places, figures = table.rows(words)
                    again = np.bincount(_repeats(places, rows), minlength=len(texts))
                    total += np.bincount(rows, figures[places, 0], len(texts)) + again * self.evidence[REPEAT]
                    count += np.bincount(rows, figures[places, 1], len(texts)) + again
                yield pd.Series(sigmoid(total / np.maximum(count, 1) + self.bias))

        return quality(column.cast("binary"))


def train(documents: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 1) -> QualityModel:
    """Train vectors and softmax on (vector numbers, counts, label) by stochastic gradient descent."""
    order = np.random.default_rng(seed)
    vectors = order.uniform(-1, 1, (REPEAT + 1, DIMENSIONS)) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    steps, step = EPOCHS * len(documents), 0
    for _ in range(EPOCHS):
        for at in order.permutation(len(documents)):
            buckets, counts, target = documents[at]
            rate = RATE * (1 - step / steps)
            step += 1
            share = counts / max(counts.sum(), 1)
            mean = share @ vectors[buckets]
            logits = mean @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[target] -= 1
            # The vectors share one gradient in proportion to their counts; scaled up, rare ones learn too.
            vectors[buckets] -= rate * np.minimum(share * len(buckets), 5)[:, None] * (output @ error)
            output -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
    difference = output[:, 1] - output[:, 0]
    return QualityModel(vectors @ difference, float(bias[1] - bias[0]))


def fit_quality(documents: DataFrame, labels: DataFrame, most_labelled_rows: int = MOST_LABELLED_ROWS) -> QualityModel:
    """Fit on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``most_labelled_rows`` labelled documents outside the held-out fold
    are used, each as a whole. They reach the driver as counts over a fixed number of
    vectors, never as text. Without labels every score is one half.
    """
    chosen = training_labels(labels, "quality", most_labelled_rows)
    rows = (
        documents.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "target", "doc_id")
        .mapInPandas(_features, "buckets array<int>, counts array<float>, target int")
        .toArrow().to_pandas()
    )
    # Tasks may end in any order; a fixed order makes reruns agree.
    found = [(np.asarray(b), np.asarray(c, float), t) for b, c, t in rows.itertuples(index=False)]
    found.sort(key=lambda row: (len(row[0]), row[1].sum(), row[0].tobytes(), row[1].tobytes(), row[2]))
    return train(found)
