"""From raw documents to a plan of training sequences, in five stages.

Each stage gets what the one before it kept, as a DataFrame with the columns of
``documents``. Its result is written as Parquet and read again, so a lost
executor never reaches back beyond the current stage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.exact import drop_exact_duplicates
from martforge.llm.mixing import mixed_documents
from martforge.llm.packing import pack_documents
from martforge.llm.queries import TOXIC_FROM
from martforge.llm.simhash import drop_near_duplicates
from martforge.llm.tables import store
from martforge.llm.toxicity import fit_toxicity

LOG = logging.getLogger(__name__)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as learned from the ``labels`` table. Without labels to learn from, all documents stay.

    NULL and empty texts have no toxic words, and stay.
    """
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if model is None:
        LOG.warning("No labels of both kinds: no document was checked for toxicity")
        return docs
    return docs.filter(model.score("text") < TOXIC_FROM)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts. NULL and empty texts are identical, and so are repeated rows."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies. Texts without words are near copies of each other."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents, so that sources reach their target weights. NULL is a source of its own."""
    return mixed_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of every document to a training sequence. A NULL or empty text is a piece that only ends."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
