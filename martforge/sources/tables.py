"""Layer tables: read the current version, replace it in full."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F


# Spark's errors for a location that is missing, and for one without files to read a schema from.
NO_FILES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class EmptyLocation(FileNotFoundError):
    """A table location holds no data files."""


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The table stored at ``path``; raises when the location is missing or has no data files.

    No schema is declared, so Spark needs a file to read it from: an empty folder
    is an error and not a table without rows.
    """
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if exc.getCondition() not in NO_FILES:
            raise
        raise EmptyLocation(f"no table files at {path}") from exc


def write_overwrite(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` in full, so reruns are idempotent."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_counted(df: DataFrame, path: str) -> int:
    """Append to the Parquet table at ``path`` and return the rows written, counted as in ``write_counted``."""
    observed, observation = observe_rows(df)
    observed.write.mode("append").parquet(path)
    return int(observation.get["rows"])


def write_counted(df: DataFrame, path: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> int:
    """Replace the table at ``path`` and return the rows written.

    The count is observed while the rows are written, in the write's final
    stage, so it costs no second pass and each task is counted once.
    """
    observation = Observation(f"rows_{uuid.uuid4().hex}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    write_overwrite(observed, path, fmt, partition_by)
    return int(observation.get["rows"])


def observe_rows(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with a row counter attached; read the count after an action that consumes it."""
    observation = Observation(f"rows_{uuid.uuid4().hex}")
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation
