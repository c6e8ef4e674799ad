"""Data audits: key conflicts, repeated export lines, unmatched returns, address history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, functions as F

from martforge.operators.dedup import dedup_counts
from martforge.operators.joins import left_join_outside_nulls
from martforge.operators.sequence import with_previous
from martforge.plans.staging import CUSTOMER_COLUMNS
from martforge.sources.fx import CONVERTED_CURRENCIES, run_day_rates


def dedup_row_audit(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows before and after keep-first deduplication per entity.

    ``tables`` maps an entity to its landing table and key column. Distinct
    keys are counted on a struct so that NULL counts as one key, which is how
    the Silver jobs group them.
    """
    parts = []
    for entity, (df, key) in tables.items():
        parts.append(dedup_counts(df, key).select(
            F.lit(entity).alias("entity"), F.lit(key).alias("key_column"),
            "rows_before", "rows_after",
            (F.col("rows_before") - F.col("rows_after")).alias("removed")))
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def orphan_returns(silver_returns: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Returns matching no order id, with the cause: null_id, padded or unknown.

    One left join on the trimmed id finds both the exact matches (dropped)
    and the ids that only match once padding is removed.
    """
    order_ids = stg_orders.select(F.col("order_id").alias("__oid")).where(F.col("__oid").isNotNull()).distinct()
    joined = left_join_outside_nulls(silver_returns.select("return_id", "order_id"), order_ids,
                                     F.col("order_id"), F.trim(F.col("order_id")) == F.col("__oid"))
    exact = F.col("__oid").isNotNull() & (F.col("order_id") == F.col("__oid"))
    cause = (F.when(F.col("order_id").isNull(), F.lit("null_id"))
             .when(F.col("__oid").isNotNull(), F.lit("padded"))
             .otherwise(F.lit("unknown")))
    return joined.where(~exact).select("return_id", "order_id", cause.alias("cause"))


# Source lines per slice in which a return id's successive exports are compared.
EXPORT_SLICE = 100_000


def return_reason_changes(order_returns: DataFrame) -> DataFrame:
    """Each export of a return whose reason differs from that of the export before it.

    Reasons compare exactly, NULL equal only to NULL.
    """
    exports = with_previous(order_returns.select("return_id", "source_line", "return_reason"),
                            "return_id", ["source_line"], ["source_line", "return_reason"],
                            F.floor(F.col("source_line") / F.lit(EXPORT_SLICE)))
    changed = ~F.col("return_reason").eqNullSafe(F.col("prev.return_reason"))
    return exports.where(F.col("prev").isNotNull() & changed).select(
        "return_id", "source_line", F.col("prev.return_reason").alias("old_reason"),
        F.col("return_reason").alias("new_reason"))


def complaining_customer_value(silver_complaints: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Complaints, unresolved complaints, orders and USD value of customers who complained."""
    complaints = (silver_complaints.groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias("complaints"),
                       F.count_if(~F.col("resolved")).alias("unresolved")))
    orders = (silver_orders
              .groupBy(F.col("order_customer_id").cast("string").alias("customer_id"))
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.sum("order_value_usd").alias("revenue_usd")))
    return complaints.join(orders, "customer_id").select(
        "customer_id", "complaints", "unresolved", "orders", "revenue_usd")


def customer_key_conflicts(stg_customers: DataFrame) -> DataFrame:
    """Customer ids with several attribute rows and the attributes that differ between them."""
    attrs = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    aggs = [F.count(F.lit(1)).alias("versions")]
    for c in attrs:
        col = F.col(c)
        # Not all equal, NULL equal to NULL: two different values, or a mix
        # of NULL and non-NULL.
        differs = (F.min(col) != F.max(col)) | ((F.count(col) > 0) & (F.count(col) < F.count(F.lit(1))))
        aggs.append(F.coalesce(differs, F.lit(False)).alias(f"__d_{c}"))
    grouped = stg_customers.groupBy("customer_id").agg(*aggs).where(F.col("versions") > 1)
    names = F.array(*[F.when(F.col(f"__d_{c}"), F.lit(c)) for c in attrs])
    return grouped.select("customer_id", "versions",
                          F.array_sort(F.array_compact(names)).alias("changed"))


def duplicate_export_lines(order_lines: DataFrame) -> DataFrame:
    """Groups of lines equal in every column but ``source_line``, with where they lie.

    A 64-bit hash of each line finds candidate groups with a narrow shuffle;
    only lines whose hash repeats are then grouped on their full contents,
    which settles hash collisions exactly. The repeated hashes are broadcast
    when adaptive execution measures them small; otherwise the semi-join's
    partitioning by hash is reused by the grouping.
    """
    content = [c for c in order_lines.columns if c != "source_line"]
    hashed = order_lines.withColumn("__h", F.xxhash64(*[F.col(c) for c in content]))
    repeated = (hashed.groupBy("__h").agg(F.count(F.lit(1)).alias("__n"))
                .where(F.col("__n") > 1).select("__h"))
    candidates = hashed.join(repeated, "__h", "left_semi")
    # Grouping on the hash as well changes no group (it is a function of the
    # contents) but lets a hash-partitioned semi-join feed the grouping
    # without a second shuffle of whole rows.
    groups = (candidates.groupBy("__h", *content)
              .agg(F.min("source_line").alias("first_line"),
                   F.max("source_line").alias("last_line"),
                   F.count(F.lit(1)).alias("__rows"))
              .where(F.col("__rows") > 1))
    return groups.select("first_line", "last_line", (F.col("__rows") - 1).alias("copies"),
                         "order_id", "order_item_id")


def line_grain_revenue(order_lines: DataFrame) -> DataFrame:
    """Per order: first-line sales kept by Silver against sales over all distinct lines.

    Lines are first reduced per (order, item) to the item's first row; the
    order's first line is the item group with the smallest first position.
    """
    items = (order_lines.groupBy("order_id", "order_item_id")
             .agg(F.min("source_line").alias("__first"),
                  F.min_by("sales", "source_line").alias("__sales")))
    item_sales = F.when(F.col("order_item_id").isNotNull(), F.col("__sales"))
    per_order = items.groupBy("order_id").agg(
        F.count("order_item_id").alias("distinct_lines"),
        F.min_by("__sales", "__first").alias("first_line_sales"),
        F.sum(item_sales).alias("line_sales"))
    return per_order.select("order_id", "distinct_lines", "first_line_sales", "line_sales",
                            (F.col("line_sales") - F.col("first_line_sales")).alias("dropped_sales"))


ADDRESS_COLUMNS = ("customer_city", "customer_state", "customer_country", "customer_zipcode")


def customer_address_changes(silver_orders: DataFrame) -> DataFrame:
    """Every change of a customer's address between consecutive orders."""
    dated = silver_orders.where(F.col("order_date").isNotNull()).select(
        "order_customer_id", "order_date", "source_line", *ADDRESS_COLUMNS)
    paired = with_previous(dated, "order_customer_id", ["order_date", "source_line"],
                           list(ADDRESS_COLUMNS), F.to_date("order_date"))
    moved = F.lit(False)
    for c in ADDRESS_COLUMNS:
        moved = moved | ~F.col(f"prev.{c}").eqNullSafe(F.col(c))
    changes = paired.where(F.col("prev").isNotNull() & moved)
    out = [F.col("order_customer_id").alias("customer_id"), "source_line",
           F.col("order_date").alias("changed_at")]
    for c in ADDRESS_COLUMNS:
        short = c.removeprefix("customer_")
        out += [F.col(f"prev.{c}").alias(f"old_{short}"), F.col(c).alias(f"new_{short}")]
    return changes.select(*out)


def fx_rate_fallback(fx_rate_docs: DataFrame, run_days: list[date]) -> DataFrame:
    """Rate per run day and converted currency, and whether the constant fallback applied.

    Each day's one-row rate frame is unpivoted into one row per currency.
    """
    parts = []
    for day in run_days:
        rates = run_day_rates(fx_rate_docs, day)
        parts.append(rates.select(F.explode(F.array(*[
            F.struct(F.lit(day).alias("run_date"), F.lit(ccy).alias("currency"),
                     F.col(f"rate_{ccy.lower()}").alias("rate"),
                     F.col(f"fallback_{ccy.lower()}").alias("fallback"))
            for ccy in CONVERTED_CURRENCIES])).alias("__r")).select("__r.*"))
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def neighbour_days(day: date) -> list[date]:
    """The day before, the day itself and the day after."""
    return [day - timedelta(days=1), day, day + timedelta(days=1)]


