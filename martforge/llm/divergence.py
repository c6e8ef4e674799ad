"""How the vocabulary of each source differs from that of other sources and of its language.

A source's terms are smoothed into shares, and two sources diverge by the triangular
discrimination of their shares, in whole billionths. All pairs of sources are
compared in a cube of cells: each cell owns two blocks of sources and one block of terms, gets
only their slices of the counts, and its part of every pair's divergence is
summed along the terms. So no task holds a whole vocabulary or all sources.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martforge.llm.tables import store
from martforge.llm.wordbytes import pieces

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# The sides of a cell.
BLOCK_SOURCES = 32
BLOCK_TERMS = 4_096
# Terms counted in a task before their counts go out.
FLUSH_TERMS = 500_000
COUNTED = ["lang", "source", "term", "count", "documents"]
# Only ASCII letters and all bytes beyond ASCII belong to terms; only A-Z change case.
LETTERS = bytes(
    ord(chr(code).lower()) if chr(code) in string.ascii_letters else code if code > 127 else 32 for code in range(256)
)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's terms by language and source, with their occurrences and the documents that hold them."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            held = documents[lang, source]
            yield pa.RecordBatch.from_arrays([
                pa.repeat(lang, len(found)), pa.repeat(source, len(found)), pa.array(found, pa.binary()),
                pa.array(found.values(), pa.int64()), pa.array(map(held.__getitem__, found), pa.int64()),
            ], COUNTED)
        counts.clear()
        documents.clear()

    size = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
            group, distinct = counts[lang, source], set()
            before = len(group)
            for piece in pieces(text):
                terms = piece.translate(LETTERS).split()
                group.update(terms)
                distinct.update(terms)
            documents[lang, source].update(distinct)
            size += len(group) - before
            if size > FLUSH_TERMS:
                yield from flush()
                size = 0
    yield from flush()


def _share(count: Column | str) -> Column:
    """Smoothed share of a term in whole billionths, from 1, by long division in steps that can't overflow."""
    rest = (F.col(count) if isinstance(count, str) else count) + 2
    whole, quotient = F.col("total") + 2 * F.col("terms"), F.lit(0)
    for _ in range(3):
        quotient = quotient * 1000 + F.call_function("div", rest * 1000, whole)
        rest = rest * 1000 % whole
    return quotient + 1


def _compare_blocks(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One cell's part of the divergence of every pair of its two source blocks.

    Rows without a term stand for a source, with the share of a term that it lacks. A term
    that none of the cell's sources has adds the same to a pair each time, so the first
    cell along the terms adds that for all terms, and every cell corrects it for its own.
    """
    lang, left, right, term_block = key
    heads = rows[rows["term"].isna()].drop_duplicates("source").sort_values("source")
    found = rows[rows["term"].notna()]
    term, distinct = pd.factorize(found["term"])
    absent = heads["share"].to_numpy()
    shares = np.repeat(absent[:, None], len(distinct), axis=1)
    shares[heads["source"].searchsorted(found["source"]), term] = found["share"].to_numpy()
    names, blocks = heads["source"].to_numpy(object), heads["source_block"].to_numpy()
    every = int(heads["terms"].iloc[0]) if term_block == 0 else 0
    source, item, values = [], [], []
    for place in np.flatnonzero(blocks == left):
        others = np.flatnonzero(blocks == right)
        others = others[others > place] if left == right else others
        lacking = (absent[place] - absent[others]) ** 2 // (absent[place] + absent[others])
        value = ((shares[place] - shares[others]) ** 2 // (shares[place] + shares[others])).sum(axis=1)
        value += (every - len(distinct)) * lacking
        own = [names[place]] * len(others)
        source += [*own, *names[others]]
        item += [*names[others], *own]
        values += [*value, *value]
    columns = {"lang": [lang] * len(source), "source": source, "item": item, "value": values}
    return pd.DataFrame(columns, dtype=object)


def source_divergence(
    documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Rank, for each source of a language, the other sources and its own typical terms by divergence.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` holds every other source of the language.
    Part ``term`` holds the ``top_terms`` terms that the source uses more than its
    language does. Only terms in at least ``least_documents`` documents of a language
    count. NULL texts, languages and sources are read as empty ones, and a source
    without terms is compared like any other. Repeated rows count each time. Other columns are not used.
    """
    named = documents.select(
        *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")),
        F.col("text").cast("binary").alias("text"),
    )
    # Tasks count before the shuffle. Dealing by language and term serves the join and both groupings.
    counts = named.mapInArrow(
        _count_terms, "lang string, source string, term binary, count long, documents long"
    ).repartition("lang", "term")
    # Both uses of the shuffle read the same columns, so that Spark runs it once.
    common = (
        counts.groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("count").alias("lang_count"), F.count("source").alias("parts"))
        .filter((F.col("documents") >= least_documents) & (F.col("parts") > 0)).drop("documents", "parts")
    )
    kept = store(
        counts.join(common.hint("shuffle_hash"), ["lang", "term"]).groupBy("lang", "source", "term").agg(
            F.sum("count").alias("count"), F.sum("documents").alias("documents"), F.first("lang_count").alias("lang_count")
        )
        .withColumn("term", F.col("term").cast("string")),
        "source-terms",
    )
    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = named.select("lang", "source").distinct()
    sizes = sources.groupBy("lang").agg(F.count("*").alias("sources"))
    groups = store(
        sources.join(totals, ["lang", "source"], "left").join(sizes, "lang").join(langs, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("source_blocks", F.ceil(F.col("sources") / BLOCK_SOURCES))
        .withColumn("term_blocks", F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1)))
        .withColumn("source_block", F.pmod(F.xxhash64("source"), "source_blocks")),
        "source-groups",
    )
    counted = kept.join(groups, ["lang", "source"]).withColumn("share", _share("count"))

    whole = F.struct(F.col("lang_total").alias("total"), "terms")
    in_lang = counted.withColumn("whole", whole).select(
        "lang", "source", "term", "share", "lang_count", "whole.total", "whole.terms"
    ).withColumn("lang_share", _share("lang_count"))
    difference = F.col("share") - F.col("lang_share")
    typical = in_lang.filter(difference > 0).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.call_function("div", difference * difference, F.col("share") + F.col("lang_share")).alias("value"),
    )

    slices = counted.withColumn("term_block", F.pmod(F.xxhash64("term"), "term_blocks"))
    heads = groups.filter("terms > 0 or sources > 1").select(
        "*", F.lit(None).cast("string").alias("term"),
        F.when(F.col("terms") > 0, _share(F.lit(0))).otherwise(1).alias("share"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("term_blocks") - 1)).alias("term_block"),
    )
    columns = ["lang", "source", "source_block", "source_blocks", "term_block", "term", "terms", "share"]
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("source_blocks") - 1))
    pairs = (
        slices.select(*columns).unionByName(heads.select(*columns)).withColumn("other", other)
        .withColumn("left", F.least("source_block", "other")).withColumn("right", F.greatest("source_block", "other"))
        .groupBy("lang", "left", "right", "term_block")
        .applyInPandas(_compare_blocks, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    typical = typical.withColumn("rank", rank).filter(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).unionByName(typical)
