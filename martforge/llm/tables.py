"""Intermediate tables of long jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import new_run_dir


def store(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder that all executors share, and read it back.

    This cuts the lineage, so a lost executor costs at most the current step.
    Like checkpoint files, these tables lie under ``spark.checkpoint.dir`` and
    can be deleted once the job has ended.
    """
    path = new_run_dir(frame.sparkSession, f"llm/{name}")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def drop_repeated_rows(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each id and text. Only texts of repeated rows are shuffled, so usually none."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashed = documents.withColumn("_text_hash", F.xxhash64(text))
    repeated = store(
        hashed.groupBy(F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_hash")).count().filter("count > 1"),
        "repeated-rows",
    )
    if repeated.isEmpty():
        return documents
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    once = hashed.join(repeated, same, "left_semi").withColumn("_text", text).dropDuplicates(["doc_id", "_text"])
    return hashed.join(repeated, same, "left_anti").unionByName(once.drop("_text")).drop("_text_hash")


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[list[pd.DataFrame]]:
    """The groups of a partition that is sorted by ``keys``, a batch's worth at a time.

    A group that continues in the next batch waits for its end, so each group
    comes out whole. Memory follows the largest group.
    """
    open_parts: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        changes = np.zeros(len(batch) - 1, bool)
        for key in keys:
            values = batch[key].to_numpy()
            changes |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(changes) + 1), len(batch)]
        if open_parts and any(open_parts[-1][key].iloc[-1] != batch[key].iloc[0] for key in keys):
            yield [pd.concat(open_parts)]
            open_parts = []
        groups = [batch.iloc[begin:end] for begin, end in zip(cuts, cuts[1:])]
        if len(groups) > 1:
            groups[0] = pd.concat([*open_parts, groups[0]])
            open_parts = []
            yield groups[:-1]
        open_parts.append(groups[-1])
    if open_parts:
        yield [pd.concat(open_parts)]
