"""Packing documents into as few sequences as possible, by a grouping genetic algorithm.

A solution is a list of bins. Crossover injects the fullest bins of one parent into the
other, removes the bins that hold the same documents, and puts the
documents this displaces back by best fit. Documents are dealt to groups of bounded size.
Each group is evolved on several islands, which are rows that Spark spreads over the cluster. After an epoch
each island's best solution moves on to the next island.

A group whose solution reaches the lower bound of bins can't improve and is done.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martforge.llm.sequences import END_OF_TEXT, SEQUENCE_TOKENS, best_fit, cut
from martforge.llm.tables import store
from martforge.llm.tokens import ADDED_TOKENS, WordTokenizer, read_ranks

GROUP_PIECES = 8_192
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 6
POPULATION = 4

Solution = list[list[int]]


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Bins that no packing can do without.

    For a threshold t, pieces longer than capacity - t share no bin with any
    piece of t or more, and no two pieces above half the capacity share one.
    """
    best = -(-int(lengths.sum()) // capacity)
    ordered = np.sort(lengths)
    sums = np.concatenate([[0], np.cumsum(ordered)])
    half = np.searchsorted(ordered, capacity // 2, "right")
    for t in np.unique(np.append(0, ordered[:half])):
        large = np.searchsorted(ordered, capacity - t, "right")
        middle = large - half
        room = middle * capacity - (sums[large] - sums[half])
        rest = sums[half] - sums[np.searchsorted(ordered, t)]
        best = max(best, len(ordered) - large + middle + max(0, -(-int(rest - room) // capacity)))
    return int(best)


def crossover(lengths: list[int], capacity: int, base: Solution, donor: Solution, order: np.random.Generator) -> Solution:
    """Inject well-filled bins of ``donor`` into ``base``."""
    filled = [sum([lengths[item] for item in items]) for items in donor]
    full = [place for place, size in enumerate(filled) if size == capacity] or [int(np.argmax(filled))]
    chosen = order.permutation(full)[: max(1, len(donor) // 4)]
    injected = [list(donor[place]) for place in chosen]
    known = {item for items in injected for item in items}
    kept = [items for items in base if known.isdisjoint(items)]
    # The emptiest bins are opened as well; their documents may fill gaps elsewhere.
    kept.sort(key=lambda items: -sum([lengths[item] for item in items]))
    kept = [list(items) for items in kept[: len(kept) - max(2, len(kept) // 50)]] if len(kept) > 2 else []
    known.update(item for items in kept for item in items)
    displaced = sorted(set(range(len(lengths))) - known, key=lambda item: -lengths[item])
    return best_fit(lengths, capacity, displaced, injected + kept)


def fitness(lengths: list[int], capacity: int, solution: Solution) -> tuple[int, float]:
    """Fewer bins are better; among equals, those whose space is left in few bins."""
    fills = np.array([sum([lengths[item] for item in items]) for items in solution]) / capacity
    return len(solution), -float((fills**2).sum())


def longest_first(lengths: list[int], capacity: int, blur: np.ndarray | float = 1.0) -> Solution:
    """Best fit with the longest pieces first, or in an order blurred by factors."""
    return best_fit(lengths, capacity, np.argsort(-np.array(lengths) * blur, kind="stable").tolist(), [])


def evolve(lengths: list[int], capacity: int, elites: list[Solution], bound: int, seed: int) -> Solution:
    """Best solution of one island after an epoch that begins with the ``elites`` it has received."""
    order = np.random.default_rng(seed)

    def rank(solution: Solution) -> tuple[int, float]:
        return fitness(lengths, capacity, solution)

    population = list(elites)
    while len(population) < POPULATION:
        population.append(longest_first(lengths, capacity, 1 + 0.1 * order.standard_normal(len(lengths))))
    for _ in range(GENERATIONS):
        population.sort(key=rank)
        if len(population[0]) <= bound:
            break
        base, donor = order.choice(len(population), 2, replace=False)
        child = crossover(lengths, capacity, population[base], population[donor], order)
        population[-1] = min(child, population[-1], key=rank)
    return min(population, key=rank)


def _bins(solution: Solution, count: int) -> list[int]:
    """Each item's bin."""
    found = np.empty(count, np.int64)
    for place, items in enumerate(solution):
        found[items] = place
    return found.tolist()


def _solution(bins: np.ndarray) -> Solution:
    order = np.argsort(bins, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(bins[order])) + 1)]


def _epoch(number: int, capacity: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                lengths = np.asarray(row.lengths)
                bound = lower_bound(lengths, capacity)
                if number == 0:
                    best = longest_first(lengths.tolist(), capacity)
                else:
                    elites = [_solution(np.asarray(bins)) for bins in row.elites]
                    best = evolve(lengths.tolist(), capacity, elites, bound, row.island + ISLANDS * number)
                yield pd.DataFrame({
                    "group": [row.group], "home": [row.island], "bins": [_bins(best, len(lengths))],
                    "used": [len(best)], "proven": [len(best) <= bound],
                })

    return run


def pack_lengths(groups: DataFrame, capacity: int) -> DataFrame:
    """Pack each row's ``lengths`` (array) for itself: ``group, bins``, each item's bin number from 0."""
    result = "group long, home int, bins array<int>, used int, proven boolean"
    # Few bytes take long to pack, so the number of tasks is given and not left to their size.
    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = groups.select("group", "lengths", F.lit(0).alias("island")).repartition(tasks, "group")
    solved = store(first.mapInPandas(_epoch(0, capacity), result), "islands")
    found, running = solved.filter("proven"), solved.filter("not proven")
    for number in range(1, EPOCHS + 1):
        if running.isEmpty():
            break
        moved = running.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        if number > 1:  # an island goes on with its own elite and that of the island before it
            moved = moved.filter(F.pmod(F.col("island") - F.col("home"), F.lit(ISLANDS)) <= 1)
        elites = moved.groupBy("group", "island").agg(F.sort_array(F.collect_list("bins")).alias("elites"))
        islands = elites.join(groups, "group").repartition(tasks, "group", "island")
        running = store(islands.mapInPandas(_epoch(number, capacity), result), "islands")
    best = F.min_by("bins", F.struct("used", "home")).alias("bins")
    return found.unionByName(running).groupBy("group").agg(best)


def token_pieces(documents: DataFrame, ranks_path: str | None, sequence_tokens: int) -> DataFrame:
    """Every document's pieces: ``doc_id, piece, start, length, ids_crc32``."""
    ranks = read_ranks(ranks_path)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(ranks, ADDED_TOKENS)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            found = []
            for row, text in enumerate(batch["text"]):
                ids = tokenizer.ids(text or "") + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, sequence_tokens)):
                    found.append((row, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
            table = pd.DataFrame(found, columns=["row", "piece", "start", "length", "ids_crc32"])
            table.insert(0, "doc_id", batch["doc_id"].to_numpy()[table.pop("row")])
            yield table

    id_type = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        pieces, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    )


def pack_documents(
    documents: DataFrame, ranks_path: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Where each piece of each document lies: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids and an end id. Only documents longer than a sequence are cut. All their
    pieces but the first fill a sequence each, so only the others need packing.
    NULL texts count as empty. Rows with equal or NULL ids are packed like any others.
    """
    pieces = store(
        token_pieces(documents, ranks_path, sequence_tokens).withColumn("number", F.monotonically_increasing_id()),
        "pieces",
    )
    full = pieces.filter(F.col("length") == sequence_tokens)
    part = pieces.filter(F.col("length") < sequence_tokens)
    group_count = -(-part.count() // GROUP_PIECES) or 1
    item = F.struct("length", "number", "doc_id", "piece", "start", "ids_crc32")
    groups = store(
        part.groupBy(F.pmod(F.xxhash64("number"), F.lit(group_count)).alias("group"))
        .agg(F.sort_array(F.collect_list(item)).alias("items")),
        "groups",
    )
    bins = pack_lengths(groups.select("group", F.col("items.length").alias("lengths")), sequence_tokens)
    placed = (
        groups.join(bins, "group")
        .select("group", F.explode(F.arrays_zip("items", "bins")).alias("placed"))
        .select("placed.items.*", (F.shiftleft("group", 32) + F.col("placed.bins")).alias("sequence_id"))
    )
    before = Window.partitionBy("sequence_id").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0).cast("long")))
    alone = full.withColumn("sequence_id", -1 - F.col("number")).withColumn("offset", F.lit(0).cast("long"))
    return alone.unionByName(placed).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
