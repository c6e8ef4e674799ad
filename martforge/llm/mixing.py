"""Mixing sources to target weights, by Sainte-Laguë apportionment.

The mix is made of blocks of equally many words. Seats, here blocks, go one by one to the
source with the highest quotient of its target and 1, 3, 5 and so on. Each source's documents
lie in shards of bounded size, to which its blocks are apportioned in the same
way. Within a shard documents are in a seeded random order, and its blocks are a
run of that order which begins at a seeded block. So whole documents are
taken, but for the two at the ends of the run. A shard that gets more blocks than it has is
taken whole first.

Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martforge.llm.tables import store

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 8
SHARD_WORDS = 1_000_000


def word_count(text: str | Column) -> Column:
    """Number of words, where words are split at ASCII white space. NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_repeats: float = MOST_REPEATS
) -> DataFrame:
    """Add each source's ``target`` to ``sizes`` (``source, source_size``).

    The sources, by code point and NULL last, take ``weights`` in turn and split ``share``
    times all words by them. No target exceeds ``most_repeats`` times its source's
    size. What lies above is split again by weight among the others.

    All targets below their limit are one common multiple of the weight. Sorted by
    limit over weight, the sources at their limit come first, so running sums give
    that multiple at once.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int")))
    weighted = weighted.withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left_words = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    multiple = weighted.withColumn("multiple", left_words / left_weight)
    # The first source that can take its part sets the multiple for all that follow.
    open_ = F.col("multiple") * F.col("weight") <= F.col("limit")
    common = F.min(F.when(open_, F.struct(F.col("limit") / F.col("weight"), "multiple"))).over(everyone)["multiple"]
    target = F.when(common.isNull(), F.col("limit")).otherwise(F.least(common * F.col("weight"), F.col("limit")))
    return multiple.withColumn("target", target).select("source", "source_size", "target")


def apportion(claims: DataFrame, group: list[str], votes: str, seats: str, order: list[str]) -> DataFrame:
    """Add ``quota`` to ``claims``: its part of the ``seats`` of its ``group``, by highest quotients.

    A claim's quota can't lie further from its exact part than half a seat for every claim of
    the group, times its part, plus a half. So only the quotients in that range compete, about three for
    each claim, however many seats there are. Equal quotients go by ``order``.
    """
    together = Window.partitionBy(*group)
    total, claimants = F.sum(votes).over(together), F.count("*").over(together)
    part = F.when(total > 0, F.col(votes) / total).otherwise(0.0)
    sure = F.greatest(F.floor(part * (F.col(seats) - claimants / 2) - 1), F.lit(0)).cast("long")
    last = F.ceil(part * (F.col(seats) + claimants / 2) + 1).cast("long")
    ranged = claims.withColumn("sure", sure).withColumn("last_seat", F.when(part > 0, last).otherwise(F.lit(0)))
    open_seats = F.col(seats) - F.sum("sure").over(together)
    seat = ranged.withColumn("open_seats", open_seats).withColumn(
        "seat", F.explode_outer(F.when(F.col("last_seat") > F.col("sure"), F.sequence("sure", F.col("last_seat") - 1)))
    )
    quotient = F.col(votes) / (2 * F.col("seat") + 1)
    ranking = Window.partitionBy(*group).orderBy(quotient.desc_nulls_last(), *order)
    won = F.col("seat").isNotNull() & (F.row_number().over(ranking) <= F.col("open_seats"))
    return (
        seat.withColumn("won", won.cast("long"))
        .groupBy(*claims.columns, "sure").agg(F.sum("won").alias("won"))
        .withColumn("quota", F.col("sure") + F.col("won")).drop("sure", "won")
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_repeats: int = MOST_REPEATS,
    seed: int = 0,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """What the mix takes of each row: ``doc_id, source, text_hash, size, source_size, target, taken, passes, start, words``.

    The mix takes the whole document ``passes`` times, and then ``words`` of its words from
    word ``start`` (from 0) on; a run that wraps around takes the words from the document's
    beginning again. ``taken`` is the sum in words. Documents without words, and
    NULL texts, have size 0 and nothing is taken of them. A NULL source is a source of its own.
    Other columns of ``documents`` are not used.
    """
    rows = store(
        documents.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("text_hash")),
        "sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_repeats)
    seats = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long")
    quotas = apportion(
        targets.withColumn("seats", seats).withColumn("mix", F.lit(0)), ["mix"], "target", "seats",
        [F.col("source").asc_nulls_last()],
    )
    quotas = store(quotas.select("source", "source_size", "target", F.col("quota").alias("source_blocks")), "quotas")

    # Sources are joined with NULL as a value of its own.
    same_source = F.col("source").eqNullSafe(F.col("named_source"))
    named = quotas.withColumnRenamed("source", "named_source")
    order = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    shard_count = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    dealt = (
        rows.join(named, same_source).drop("named_source")
        .withColumn("position", order)
        .withColumn("shard", F.pmod(F.xxhash64("position"), shard_count))
    )
    shards = dealt.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks")
    )
    shards = apportion(shards, ["source"], "shard_size", "source_blocks", ["shard"])
    blocks = F.ceil(F.col("shard_size") / BLOCK_WORDS)
    quota = F.least(F.col("quota"), blocks * most_repeats)
    shards = store(
        shards.select(
            F.col("source").alias("named_source"), F.col("shard").alias("named_shard"), "shard_size",
            F.when(blocks > 0, F.floor(quota / blocks)).otherwise(0).alias("passes"),
            F.when(blocks > 0, (quota % blocks) * BLOCK_WORDS).otherwise(0).alias("run"),
            F.when(blocks > 0, F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), blocks) * BLOCK_WORDS)
            .otherwise(0).alias("from"),
        ),
        "shards",
    )

    # Rows without words need no place; each is alone, so that any number of them can lie in a shard.
    wordless = F.when(F.col("size") == 0, F.col("position"))
    in_shard = Window.partitionBy("source", "shard", wordless).orderBy("position", "doc_id", "text_hash")
    placed = dealt.withColumn(
        "offset",
        F.sum("size").over(in_shard.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size"),
    )
    end, run_end = F.col("offset") + F.col("size"), F.col("from") + F.col("run")

    def overlap(begin: Column, until: Column) -> Column:
        return F.greatest(F.least(end, until) - F.greatest(F.col("offset"), begin), F.lit(0))

    # The run may go on at the shard's beginning; the short last block makes up no words there.
    last = F.ceil(F.col("shard_size") / BLOCK_WORDS) * BLOCK_WORDS
    ahead, wrapped = overlap(F.col("from"), F.least(run_end, last)), overlap(F.lit(0), run_end - last)
    start = F.when(ahead > 0, F.greatest(F.col("from") - F.col("offset"), F.lit(0))).otherwise(F.lit(0))
    return (
        placed.join(shards, same_source & (F.col("shard") == F.col("named_shard")))
        .select(
            "doc_id", "source", "text_hash", "size", "source_size", "target",
            (F.col("passes") * F.col("size") + ahead + wrapped).cast("long").alias("taken"),
            F.col("passes").cast("int").alias("passes"), start.cast("long").alias("start"),
            (ahead + wrapped).cast("long").alias("words"),
        )
    )


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: ``documents`` with each row as often as the mix takes it, and with all columns.

    ``settings`` are those of ``mix_sources``. Where only a part of a document is
    taken, its text is that part's words with single spaces between them.
    """
    mix = mix_sources(documents, **settings).filter("taken > 0")
    # Rows that repeat id and text would meet each other's counts; they share the largest.
    part = F.max(F.struct("taken", "passes", "start", "words", "size")).alias("part")
    mix = mix.groupBy("doc_id", "text_hash").agg(part)
    same = documents["doc_id"].eqNullSafe(mix["doc_id"]) & (F.xxhash64(documents["text"]) == mix["text_hash"])
    words = F.regexp_extract_all(documents["text"], F.lit(WORD), F.lit(0))
    start, count, size = mix["part.start"], mix["part.words"], mix["part.size"]
    wrapped = F.greatest(start + count - size, F.lit(0))
    cut = F.array_join(
        F.concat(F.slice(words, (start + 1).cast("int"), count.cast("int")), F.slice(words, F.lit(1), wrapped.cast("int"))), " "
    )
    whole = F.array_repeat(documents["text"], mix["part.passes"])
    texts = F.when(count == 0, whole).when(count == size, F.array_repeat(documents["text"], mix["part.passes"] + 1))
    texts = texts.otherwise(F.concat(whole, F.array(cut)))
    others = [documents[name] for name in documents.columns if name != "text"]
    return documents.join(mix, same).select(*others, F.explode(texts).alias("text")).select(*documents.columns)
