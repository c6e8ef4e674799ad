"""Daily exchange-rate documents: parsing, filtering, picking a run day's rates."""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from martforge.schemas import RATE_DOCUMENT

# Currencies the rate ingest keeps, in the order the source lists them.
TRACKED_CURRENCIES = ("USD", "GBP", "EUR", "CAD", "AUD", "NGN", "JPY", "ZAR")

# Rates used when the run day's document, or a currency in it, is missing.
FALLBACK_RATES = {"USD": 1.0, "GBP": 0.79, "EUR": 0.92}

# Currencies Silver orders are converted into.
CONVERTED_CURRENCIES = ("USD", "GBP", "EUR")


def parse_rate_document(payload: Column) -> Column:
    """Struct of base, date and rates; NULL for truncated, empty or non-object payloads."""
    return F.from_json(payload, RATE_DOCUMENT, {"mode": "PERMISSIVE"})


def readable_documents(fx_rate_docs: DataFrame) -> DataFrame:
    """Documents whose payload parses as a JSON object with a rates object."""
    return (fx_rate_docs
            .select("run_date", "file_name", parse_rate_document(F.col("payload")).alias("doc"))
            .where(F.col("doc.rates").isNotNull()))


def tracked_rates(rates: Column) -> Column:
    """Keep only the tracked currencies, matched exactly."""
    return F.map_filter(rates, lambda k, _v: k.isin(*TRACKED_CURRENCIES))


def filtered_documents(fx_rate_docs: DataFrame) -> DataFrame:
    """One filtered document per readable row: run_date, base, date and tracked rates."""
    return readable_documents(fx_rate_docs).select(
        "run_date",
        F.col("doc.base").alias("base"),
        F.col("doc.date").alias("date"),
        tracked_rates(F.col("doc.rates")).alias("rates"),
    )


def rate_history(fx_rate_docs: DataFrame) -> DataFrame:
    """One row per readable document and tracked currency present in it."""
    docs = filtered_documents(fx_rate_docs)
    exploded = docs.select(
        "run_date",
        F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
               F.try_to_date(F.col("date"), "yyyy-MM-dd")).alias("payload_date"),
        F.explode("rates").alias("currency", "rate"),
    )
    return exploded.select("run_date", "payload_date", "currency", "rate")


def daily_rates(fx_rate_docs: DataFrame) -> DataFrame:
    """One rate per tracked currency and run day: that of the last file, by name, which has one."""
    rates = readable_documents(fx_rate_docs).select(
        "run_date", "file_name", F.explode(tracked_rates(F.col("doc.rates"))).alias("currency", "rate"))
    return (rates.where(F.col("rate").isNotNull() & ~F.isnan("rate"))
            .groupBy("currency", "run_date").agg(F.max_by("rate", "file_name").alias("rate")))


def run_day_rates(fx_rate_docs: DataFrame, run_day: date,
                  currencies: tuple[str, ...] = CONVERTED_CURRENCIES) -> DataFrame:
    """Exactly one row: the rate per currency that a run on ``run_day`` applies.

    The document is the one filed for that run day (the payload's own date is
    ignored). A missing or unreadable document, or a currency absent from it,
    falls back to the constant rate. The global aggregate guarantees a single
    row even when no document matches, so the result can be broadcast safely.
    """
    day_docs = (fx_rate_docs
                .where(F.col("run_date") == F.lit(run_day))
                .select("file_name", parse_rate_document(F.col("payload")).alias("doc")))
    picked = day_docs.agg(F.max_by(F.col("doc.rates"), F.col("file_name")).alias("rates"))
    cols = []
    for ccy in currencies:
        found = F.try_element_at(F.col("rates"), F.lit(ccy))
        found = F.nanvl(found, F.lit(None).cast("double"))
        cols.append(F.coalesce(found, F.lit(FALLBACK_RATES[ccy])).alias(f"rate_{ccy.lower()}"))
        cols.append(found.isNull().alias(f"fallback_{ccy.lower()}"))
    return picked.select(*cols)


def write_daily_documents(documents: DataFrame, path: str) -> None:
    """Store one document per run day, partitioned by run_date.

    Dynamic partition overwrite replaces only the days being written, so a
    rerun of one day leaves every other day untouched.
    """
    # One task per day writes that day's single document file.
    (documents.repartition("run_date").write
     .option("partitionOverwriteMode", "dynamic")
     .mode("overwrite")
     .partitionBy("run_date")
     .json(path))


def stored_run_day_rates(spark: SparkSession, path: str, run_day: date,
                         currencies: tuple[str, ...] = CONVERTED_CURRENCIES) -> DataFrame:
    """The run day's rates read from the per-day document store; constants when it is absent.

    Only the run day's partition is read. A store or day that does not exist
    gives the fallback rates rather than an error, as a missing file does.
    """
    schema = T.StructType(RATE_DOCUMENT.fields + [T.StructField("run_date", T.DateType(), True)])
    try:
        day = (spark.read.schema(schema).json(path)
               .where(F.col("run_date") == F.lit(run_day))
               .select(F.col("run_date"), F.lit("stored").alias("file_name"),
                       F.to_json(F.struct("base", "date", "rates")).alias("payload")))
        # Resolving the plan now surfaces a missing path here.
        _ = day.columns
    except AnalysisException:
        day = spark.createDataFrame([], "run_date date, file_name string, payload string")
    return run_day_rates(day, run_day, currencies)
