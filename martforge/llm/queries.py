"""Ready-made jobs over a folder of corpus tables, one function per job.

Each takes a session and the folder that holds the Parquet tables
(``documents``, ``labels``, ``embeddings``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.alignment import align_tokenizers
from martforge.llm.divergence import source_divergence
from martforge.llm.exact import exact_duplicates
from martforge.llm.labelled import held_out
from martforge.llm.licences import scan_licences
from martforge.llm.mixing import mix_sources
from martforge.llm.neighbours import nearest_neighbours
from martforge.llm.packing import pack_documents
from martforge.llm.personal import PATTERN_KINDS, find_personal_data
from martforge.llm.phrases import repeated_passages
from martforge.llm.quality import fit_quality
from martforge.llm.sequences import packed_sequences
from martforge.llm.simhash import near_duplicates
from martforge.llm.toxicity import fit_toxicity

GOOD_FROM = 0.3
TOXIC_FROM = 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _scored(documents: DataFrame, score, threshold: float) -> DataFrame:
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones."""
    documents = _table(spark, folder, "documents")
    model = fit_quality(documents, _table(spark, folder, "labels"))
    return _scored(documents, model.score("text"), GOOD_FROM)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    documents = _table(spark, folder, "documents")
    model = fit_toxicity(documents, _table(spark, folder, "labels"))
    # Without labels nothing speaks for either class, so every document counts as ordinary.
    return _scored(documents, model.score("text") if model else F.lit(0.0), TOXIC_FROM)


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have identical texts, and which one of each group stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits or fewer."""
    return near_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes, so that sources reach their target weights."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "passes", "start", "words"
    )


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of token ids, with segment ends and positions."""
    return packed_sequences(_table(spark, folder, "documents"))


def sequence_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Which sequence each piece of each document goes to, with as few sequences as possible."""
    return pack_documents(_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return scan_licences(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and digest of the strict matches, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strict = F.filter("spans", lambda x: ~x["learned"])
    digest = F.sha2(joined(strict), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, PATTERN_KINDS), digest, joined(F.col("spans")).alias("spans"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document."""
    return align_tokenizers(_table(spark, folder, "documents"))


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources of a language differ most from each other, and the terms typical of each."""
    return source_divergence(_table(spark, folder, "documents"))


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document repeats of earlier ones, and the digest of the rest."""
    return repeated_passages(_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")
