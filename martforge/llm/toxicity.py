"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary documents.

A word is predicted from the word before it, then by itself, each time on discounted
counts of its class. What the discounts leave goes to a distribution that both
classes share: how many different words precede a word in all documents. So a
rare expression is weighed by what the whole corpus knows of it, and a word that is new
to both classes favours neither.

Most words of a toxic document are ordinary, and chance makes each of them favour one model
a little. So a document's figure is the difference of its log-likelihoods under both models
as far as a word exceeds a margin, divided by the number of words. A logistic curve, fitted on
labelled documents that the models haven't seen, turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.labelled import fit_logistic, fold, sigmoid, training_labels
from martforge.llm.tables import store

# Chance puts many words and pairs of words behind up to three words of a class, so these teach nothing.
DISCOUNT = 3.0
# Near copies of a text with a few changed words repeat its pairs in somewhat different company.
PAIR_DISCOUNT = 8.0
MOST_LABELLED_ROWS = 10_000
CALIBRATION_FOLD = 4
# How much a word has to favour the toxic model before it counts.
MARGIN = 1.7
# Relative error of the number of different words before a word.
CONTEXT_ERROR = 0.2
CLASSES = ["ordinary", "toxic"]


def plain_text(text: Column) -> Column:
    """Words in lower case, with single spaces for anything between them: an expression is the same in any punctuation."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[\s\p{Punct}]+", " "))


def phrases(texts: DataFrame, size: int, *others: str) -> DataFrame:
    """Each ``word`` of each text with the ``previous`` one, and for a ``size`` of 3 with the ``earlier`` one; empty before the text."""
    words = F.split(plain_text(F.col("text")), " ")
    names = ["earlier", "previous", "word"][-size:]
    columns = [F.concat(*[F.array(F.lit(""))] * shift, words).alias(name) for shift, name in zip(range(size - 1, -1, -1), names)]
    # Behind the last word the columns go on for a while.
    phrase = F.explode(F.arrays_zip(*columns)).alias("phrase")
    return texts.select(*others, phrase).select(*others, "phrase.*").filter("word is not null")


def word_contexts(documents: DataFrame, known: DataFrame) -> DataFrame:
    """How many different words precede each ``known`` word in all documents, about.

    Words that no class knows well are one group without a name, whose words are told apart with what precedes them.
    ``known`` is part of what the driver gathers for the model, so each task can hold it. That way the
    words of the documents are counted where they are read, and only counts are shuffled.
    """
    known = F.broadcast(known.select("word", F.col("word").alias("known")))
    contexts = F.approx_count_distinct(F.xxhash64("previous", "word"), CONTEXT_ERROR).cast("double")
    return phrases(documents, 2).join(known, "word", "left").groupBy("known").agg(contexts.alias("contexts"))


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of the toxic to the ordinary model, by place in ``words``.

    ``alone`` has them for each word by itself, and behind the last word for unknown ones. ``after`` is what
    backing off from a previous word adds. ``pairs`` are sorted, as previous place times the number of places plus place.
    """

    words: list[str]
    alone: np.ndarray
    after: np.ndarray
    pairs: np.ndarray
    pair_ratio: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def figures(self, texts: pd.Series, places: dict[str, int]) -> np.ndarray:
        """Square root of the mean excess per word of each text of ``plain_text``; texts without words have none."""
        found, unknown = np.zeros(len(texts)), len(self.words)
        for row, text in enumerate(texts):
            words = text.split(" ")
            place = np.fromiter(map(places.get, words, repeat(unknown)), np.int64, len(words))
            previous = np.append(places.get("", unknown), place[:-1])
            ratio = self.alone[place] + self.after[previous]
            if len(self.pairs):
                pair = previous * (unknown + 1) + place
                at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
                ratio = np.where(self.pairs[at] == pair, self.pair_ratio[at], ratio)
            found[row] = np.maximum(ratio - MARGIN, 0).mean() if text else 0.0
        return np.sqrt(found)

    def places(self) -> dict[str, int]:
        return dict(zip(self.words, range(len(self.words))))

    def score(self, text: str | Column) -> Column:
        """Probability that a text is toxic."""
        column = F.col(text) if isinstance(text, str) else text

        @F.pandas_udf("double")
        def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            places = self.places()
            for texts in batches:
                yield pd.Series(sigmoid(self.slope * self.figures(texts, places) + self.intercept))

        return toxicity(plain_text(column))


def _ratios(words: pd.DataFrame, previous: pd.DataFrame, pairs: pd.DataFrame, totals: dict[str, float]) -> ToxicityModel:
    """Both models' log-likelihood ratios from discounted counts and the shared distribution."""
    names = sorted({*words["word"], *previous["previous"]})
    place = dict(zip(names, range(len(names))))
    unknown = len(names)
    contexts = np.zeros(unknown + 1)
    contexts[words["word"].map(place)] = words["contexts"]
    shared = np.maximum(contexts, 1) / max(totals["contexts"], contexts.sum(), 1)
    before, after = pairs["previous"].map(place).to_numpy(np.int64), pairs["word"].map(place).to_numpy(np.int64)
    alone, weight, together = [], [], []
    for kind in CLASSES:
        share = np.zeros(unknown + 1)
        share[words["word"].map(place)] = np.maximum(words[kind] - DISCOUNT, 0) / max(totals[kind], 1)
        single = share + (1 - share.sum()) * shared
        left = np.ones(unknown + 1)
        total = np.ones(unknown + 1)
        total[previous["previous"].map(place)] = np.maximum(previous[kind], 1)
        share = np.maximum(pairs[kind].to_numpy() - PAIR_DISCOUNT, 0) / total[before]
        left -= np.bincount(before, share, unknown + 1)
        alone.append(np.log(single))
        weight.append(np.log(left))
        together.append(np.log(share + left[before] * single[after]))
    key = before * (unknown + 1) + after
    order = np.argsort(key)
    return ToxicityModel(
        names, alone[1] - alone[0], weight[1] - weight[0], key[order], (together[1] - together[0])[order]
    )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, most_labelled_rows: int = MOST_LABELLED_ROWS
) -> ToxicityModel | None:
    """Fit the models on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    A word or pair counts once for each different word before it, so copies of a text add nothing.
    Class counts come from at most ``most_labelled_rows`` labelled texts outside the held-out fold. Both classes learn from equally many, since discounts would weigh more on the one
    with fewer. Only words and pairs above their discount go to the
    driver. The shared distribution covers the words of every document. NULL texts count as
    empty. Without labels of both kinds there is nothing to compare, and the result is None.
    """
    usable = labels.filter(fold("doc_id") != CALIBRATION_FOLD)
    by_class = [training_labels(usable.filter(F.col("toxic") == kind), "toxic", most_labelled_rows // 2) for kind in (0, 1)]
    size = min(chosen.count() for chosen in by_class)
    if not size:
        return None
    to_learn = by_class[0].limit(size).unionByName(by_class[1].limit(size))
    sums = [F.sum(F.col(kind)).cast("double").alias(kind) for kind in CLASSES]
    most = F.greatest(*CLASSES)
    labelled = documents.select("doc_id", "text").join(F.broadcast(to_learn), "doc_id")
    pairs = store(
        phrases(labelled, 3, "target").distinct().groupBy("previous", "word")
        .agg(F.count_if(F.col("target") == 0).alias("ordinary"), F.count_if(F.col("target") == 1).alias("toxic")),
        "word-pairs",
    )
    follows = [F.count_if(F.col(kind) > 0).cast("double").alias(kind) for kind in CLASSES]
    known = store(
        pairs.groupBy("word").agg(*follows, F.max(most).alias("in_pair"))
        .filter((most > DISCOUNT) | (F.col("in_pair") > PAIR_DISCOUNT)),
        "class-words",
    )
    contexts = store(word_contexts(documents, known), "word-contexts")
    totals = {**pairs.agg(*follows).first().asDict(), "contexts": contexts.agg(F.sum("contexts")).first()[0] or 0.0}
    words = known.join(contexts.withColumnRenamed("known", "word"), "word")
    often = pairs.filter(most > PAIR_DISCOUNT)
    previous = pairs.groupBy("previous").agg(*sums).join(often.select("previous").distinct(), "previous")
    model = _ratios(*(part.toArrow().to_pandas() for part in (words, previous, often)), totals)
    calibration = training_labels(labels.filter(fold("doc_id") == CALIBRATION_FOLD), "toxic", most_labelled_rows)
    unseen = documents.join(F.broadcast(calibration), "doc_id").select(plain_text(F.col("text")).alias("text"), "target")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = model.places()
        for batch in batches:
            yield pd.DataFrame({"figure": model.figures(batch["text"], places), "target": batch["target"]})

    measured = unseen.mapInPandas(measure, "figure double, target int").toArrow().to_pandas()
    model.slope, model.intercept = fit_logistic(measured["figure"].to_numpy(), measured["target"].to_numpy())
    return model
