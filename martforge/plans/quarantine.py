"""Clean and rejected landing rows, so that a few bad rows don't stop a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from martforge.operators.quality import with_failures
from martforge.phases import run_phase
from martforge.plans.suites import SUITES
from martforge.sources.landing import landing_path, read_exported
from martforge.sources.tables import write_overwrite


def split_landing(spark: SparkSession, landing_dir: str, target: str) -> DataFrame:
    """Write every row of the checked landing tables to ``target/clean`` or ``target/quarantine``.

    Clean rows keep their columns and values, under the names that the batch reads;
    rejected rows also carry ``failed``. The clean tables pass their quality suites.
    Returns entity, source_line and failed checks per rejected row.
    """
    def split(entity: str) -> DataFrame:
        table, checks = SUITES[entity]
        marked = with_failures(read_exported(spark, landing_dir, table), checks, "source_line")
        write_overwrite(marked.where(F.size("failed") == 0).drop("failed"), landing_path(f"{target}/clean", table))
        rejected = landing_path(f"{target}/quarantine", table)
        write_overwrite(marked.where(F.size("failed") > 0), rejected)
        return spark.read.parquet(rejected).select(F.lit(entity).alias("entity"), "source_line", "failed")

    parts = run_phase({entity: (lambda entity=entity: split(entity)) for entity in SUITES})
    out = None
    for part in parts.values():
        out = part if out is None else out.unionByName(part)
    return out
