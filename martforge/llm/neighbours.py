"""Nearest neighbours by a block matrix join.

Queries and vectors are dealt to blocks, and every pair of blocks meets in one
task as a tile of the product matrix. A tile is first computed on vectors
rounded to 8-bit integers. Each such product comes with a bound of its rounding
error, so it is known which pairs can't be among the nearest. The others are
computed again in double precision, and heaps merge the tiles' results.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.tables import store, whole_groups

NEAREST = 20
QUERY_BLOCK = 4_096
VECTOR_BLOCK = 16_384
# Rows of a tile that are multiplied at once.
QUERY_ROWS = 256


def usable(vector: str) -> Column:
    """Whether a vector takes part: it holds finite numbers only, and not just zeros."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector as 8-bit integers, its scale, and the length of what rounding lost."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    scale[scale == 0] = 1
    whole = np.rint(vectors / scale)
    lost = np.sqrt(((vectors - whole * scale) ** 2).sum(axis=1))
    return whole.astype(np.int8), scale[:, 0], lost


def nearest_in_tile(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray, count: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``count`` largest inner products in the tile: id, scores, vector ids.

    Equal vectors are compared once, and stand for their smallest ids.
    """
    order = np.lexsort((vector_ids, *vectors.T))
    vectors, vector_ids = vectors[order], vector_ids[order]
    new = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(vectors))
    distinct = vectors[starts]
    whole, scale, lost = rounded(distinct)
    size = np.sqrt((distinct**2).sum(axis=1))
    own_whole, own_scale, own_lost = rounded(queries)
    own_size = np.sqrt((queries**2).sum(axis=1))
    # Products of 8-bit integers are exact in single precision up to a thousand dimensions.
    exact = np.float32 if queries.shape[1] <= 1024 else np.float64
    whole, own_whole = whole.astype(exact).T, own_whole.astype(exact)
    keep = min(count + 1, len(distinct))
    for at in range(0, len(queries), QUERY_ROWS):
        part = slice(at, at + QUERY_ROWS)
        about = (own_whole[part] @ whole) * own_scale[part, None] * scale
        # |q·v - q'·v'| <= |q - q'| |v| + |q'| |v - v'|, with room for the floating-point error.
        error = own_lost[part, None] * size + (own_size[part] + own_lost[part])[:, None] * lost
        error += 1e-6 * own_size[part, None] * size
        floor = np.partition(about - error, len(distinct) - keep, axis=1)[:, len(distinct) - keep]
        rows, columns = np.nonzero(about + error >= floor[:, None])
        scores = np.einsum("ij,ij->i", queries[part][rows], distinct[columns])
        cuts = np.searchsorted(rows, np.arange(len(about) + 1))
        for row, (begin, end) in enumerate(zip(cuts, cuts[1:])):
            # A query may find itself, so one more than asked for is looked at.
            best = begin + np.lexsort((vector_ids[starts[columns[begin:end]]], -scores[begin:end]))
            taken = np.minimum(ends[columns[best]] - starts[columns[best]], count + 1)
            ids = np.concatenate([
                vector_ids[start:start + size_] for start, size_ in zip(starts[columns[best[:keep]]], taken)
            ])
            found = np.repeat(scores[best[:keep]], taken[:keep])
            other = ids != query_ids[at + row]
            ids, found = ids[other], found[other]
            first = np.lexsort((ids, -found))[:count]
            yield int(query_ids[at + row]), found[first], ids[first]


def nearest_neighbours(vectors: DataFrame, is_query: Column, vector: str = "embedding", count: int = NEAREST) -> DataFrame:
    """The ``count`` nearest rows of every query: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and an array column; ``is_query`` selects the queries. Score is the
    inner product of the original vectors in double precision. Equal scores go
    by smaller id. A row isn't its own neighbour. Vectors that are NULL, zero, or hold NULL
    or non-finite numbers take no part, nor do rows without an id. All vectors need the same length.
    """
    rows = store(
        vectors.filter(usable(vector) & F.col("vec_id").isNotNull())
        .select(F.col("vec_id").cast("long"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks")),
        "vectors",
    )
    total, asking = rows.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    query_blocks, vector_blocks = -(-asking // QUERY_BLOCK) or 1, -(-total // VECTOR_BLOCK) or 1

    def dealt(frame: DataFrame, blocks: int, others: int, own: str, other: str) -> DataFrame:
        """Rows with their own block's number, once for each block of the other side."""
        return frame.select(
            "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), F.lit(own == "query_block").alias("asks"),
        )

    tiles = dealt(rows.filter("asks"), query_blocks, vector_blocks, "query_block", "vector_block").unionByName(
        dealt(rows, vector_blocks, query_blocks, "vector_block", "query_block")
    )

    def multiply(tile: pa.Table) -> pa.Table:
        ids = tile.column("vec_id").to_numpy()
        asks = tile.column("asks").to_numpy()
        flat = tile.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        matrix = flat.reshape(len(ids), -1)
        found = []
        if asks.any() and not asks.all():
            found = list(nearest_in_tile(matrix[asks], ids[asks], matrix[~asks], ids[~asks], count))
        return pa.table({
            "query_id": pa.array([query for query, _, _ in found], pa.int64()),
            "scores": pa.array([scores for _, scores, _ in found], pa.list_(pa.float64())),
            "ids": pa.array([ids for _, _, ids in found], pa.list_(pa.int64())),
        })

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for groups in whole_groups(batches, ["query_id"]):
            merged = []
            for group in groups:
                runs = [zip((-scores).tolist(), ids.tolist()) for scores, ids in zip(group["scores"], group["ids"])]
                best = dict.fromkeys(heapq.merge(*runs))
                query = int(group["query_id"].iloc[0])
                merged += [(query, rank, id_, -score) for rank, (score, id_) in zip(range(1, count + 1), best)]
            yield pd.DataFrame(merged, columns=["query_id", "rank", "vec_id", "score"])

    found = tiles.groupBy("query_block", "vector_block").applyInArrow(
        multiply, "query_id long, scores array<double>, ids array<long>"
    )
    return found.repartition("query_id").sortWithinPartitions("query_id").mapInPandas(
        merge, "query_id long, rank int, vec_id long, score double"
    )
