"""Business reports over the Silver tables and the star schema.

Every report is a grouped aggregate or a composition of the operators in
``martforge.operators``; none sorts a whole table in one task or gathers a
customer's orders into one task.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from martforge.functions.dates import days_between, month_start, parse_order_time, week_start
from martforge.functions.flags import price_tier
from martforge.operators.ranking import count_strictly_below_many
from martforge.operators.sequence import with_previous
from martforge.session import new_run_dir
from martforge.sources.fx import TRACKED_CURRENCIES, daily_rates
from martforge.sources.tables import write_overwrite


def _dated(silver_orders: DataFrame) -> DataFrame:
    return silver_orders.where(F.col("order_date").isNotNull())


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def daily_global_sales(silver_orders: DataFrame) -> DataFrame:
    """Orders and USD value per order day; each order counts once with its first line's value."""
    return (_dated(silver_orders)
            .groupBy(F.to_date("order_date").alias("order_day"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_value_usd").alias("sales_usd"),
                 F.avg("order_value_usd").alias("avg_order_usd")))


def region_monthly_performance(silver_orders: DataFrame) -> DataFrame:
    """Revenue per region and month, change against the previous calendar month, and its rank."""
    monthly = (_dated(silver_orders)
               .groupBy("order_region", month_start(F.col("order_date")).alias("month_start"))
               .agg(F.count(F.lit(1)).alias("orders"),
                    F.coalesce(F.sum("order_value_usd"), F.lit(0.0)).alias("revenue_usd")))
    previous = monthly.select(
        F.struct(F.col("order_region")).alias("__r"),
        F.add_months(F.col("month_start"), 1).alias("__m"),
        F.col("revenue_usd").alias("prev_revenue_usd"))
    joined = (monthly.withColumn("__r", F.struct(F.col("order_region")))
              .withColumn("__m", F.col("month_start"))
              .join(previous, ["__r", "__m"], "left")
              .drop("__r", "__m"))
    change = F.try_divide(F.col("revenue_usd") - F.col("prev_revenue_usd"),
                          F.col("prev_revenue_usd")) * F.lit(100.0)
    with_change = joined.withColumn("change_pct", change)
    # Regions per month are few, so ranking within a month is a small window.
    by_month = Window.partitionBy("month_start", F.col("change_pct").isNull()).orderBy("change_pct")
    return with_change.select(
        "order_region", "month_start", "orders", "revenue_usd", "prev_revenue_usd", "change_pct",
        F.when(F.col("change_pct").isNotNull(), F.rank().over(by_month)).cast("long").alias("change_rank"))


def canada_delivery_delays(silver_orders: DataFrame, country: str = "Canada") -> DataFrame:
    """Weekly late share and mean shipping delay of orders shipped to one country."""
    rows = _dated(silver_orders).where(F.col("order_country") == F.lit(country))
    delay = F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")
    return (rows.groupBy(week_start(F.col("order_date")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("delivery_status") == F.lit("Late delivery")).alias("late_orders"),
                 F.avg(delay).alias("avg_delay_days"))
            .select("week_start", "orders", "late_orders",
                    _ratio(F.col("late_orders"), F.col("orders")).alias("late_share"),
                    "avg_delay_days"))


def weekly_return_rate(silver_returns: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Returns dated in a week over orders placed in that week, counted independently."""
    returns = (silver_returns.where(F.col("return_date").isNotNull())
               .groupBy(week_start(F.col("return_date")).alias("week_start"))
               .agg(F.count(F.lit(1)).alias("returns")))
    orders = (_dated(silver_orders)
              .groupBy(week_start(F.col("order_date")).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("orders")))
    joined = (returns.join(orders, "week_start", "full")
              .select("week_start",
                      F.coalesce(F.col("returns"), F.lit(0)).cast("long").alias("returns"),
                      F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders")))
    return joined.withColumn("return_rate", _ratio(F.col("returns"), F.col("orders")))


# Grouping id of each rollup level for rollup(order_year, market, order_region).
ROLLUP_LEVELS = {0: "market_region_year", 1: "market_year", 3: "year", 7: "total"}


def revenue_rollup(silver_orders: DataFrame) -> DataFrame:
    """Orders and USD revenue by market, region and year with year and grand subtotals."""
    rolled = (silver_orders.rollup("order_year", "market", "order_region")
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.sum("order_value_usd").alias("revenue_usd"),
                   F.grouping_id().alias("__gid")))
    level = F.lit(None).cast("string")
    for gid, name in ROLLUP_LEVELS.items():
        level = F.when(F.col("__gid") == gid, F.lit(name)).otherwise(level)
    return rolled.select(level.alias("level"), "market", "order_region", "order_year",
                         "orders", "revenue_usd")


def top_customers_by_market(silver_orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest USD order value in each market.

    ``row_number() <= n`` plans as a WindowGroupLimit, which keeps only the
    top ``n`` per market in every task before the shuffle.
    """
    per_customer = (silver_orders.where(F.col("order_value_usd").isNotNull())
                    .groupBy("market", "order_customer_id")
                    .agg(F.sum("order_value_usd").alias("revenue_usd"),
                         F.count(F.lit(1)).alias("orders")))
    order = Window.partitionBy("market").orderBy(F.col("revenue_usd").desc(),
                                                 F.col("order_customer_id").asc_nulls_last())
    return (per_customer.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select("market", F.col("rank").cast("long").alias("rank"),
                    F.col("order_customer_id").alias("customer_id"), "revenue_usd", "orders"))


def shipping_mode_performance(fct_shipping_performance: DataFrame) -> DataFrame:
    """On-time, late and cancelled counts and shares, and mean delay per shipping mode."""
    return (fct_shipping_performance.groupBy("shipping_mode")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("is_on_time")).alias("on_time"),
                 F.count_if(F.col("late_delivery_risk") == 1).alias("late"),
                 F.count_if(F.col("delivery_status") == F.lit("Shipping canceled")).alias("canceled"),
                 F.avg("shipping_delay_days").alias("avg_delay_days"))
            .select("shipping_mode", "orders", "on_time", "late", "canceled",
                    _ratio(F.col("on_time"), F.col("orders")).alias("on_time_rate"),
                    "avg_delay_days"))


def refunds_by_reason(fct_returns: DataFrame) -> DataFrame:
    """Returns, matched returns, refund total and mean refund share per return reason."""
    return (fct_returns.groupBy("return_reason")
            .agg(F.count(F.lit(1)).alias("returns"),
                 F.count("order_value_usd").alias("matched"),
                 F.sum("refund_amount").alias("refund_total"),
                 F.avg("refund_rate_pct").alias("avg_refund_rate_pct")))


def complaint_resolution_rate(stg_customer_complaints: DataFrame) -> DataFrame:
    """Complaints and resolution rate per complaint type and month."""
    return (stg_customer_complaints
            .groupBy("complaint_type", month_start(F.col("complaint_date")).alias("month_start"))
            .agg(F.count(F.lit(1)).alias("complaints"),
                 F.count_if(F.col("resolved")).alias("resolved"))
            .select("complaint_type", "month_start", "complaints", "resolved",
                    _ratio(F.col("resolved"), F.col("complaints")).alias("resolution_rate")))


def price_tier_revenue(silver_orders: DataFrame) -> DataFrame:
    """Orders and USD revenue per price tier and product category."""
    return (silver_orders
            .groupBy(price_tier(F.col("product_price")).alias("price_tier"), "category_name")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_value_usd").alias("revenue_usd")))


def customer_cohort_retention(silver_orders: DataFrame) -> DataFrame:
    """Members of each first-order cohort who order again N calendar months later."""
    dated = _dated(silver_orders).select(
        F.struct(F.col("order_customer_id")).alias("__c"),
        month_start(F.col("order_date")).alias("__month"))
    # Distinct (customer, month) pairs: a shared account contributes one row
    # per active month, not one per order.
    activity = dated.distinct()
    cohorts = activity.groupBy("__c").agg(F.min("__month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (F.months_between(F.col("__month"), F.col("cohort_month"))).cast("long")
    active = (activity.join(cohorts, "__c")
              .groupBy("cohort_month", months_since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active", "cohort_size",
                    _ratio(F.col("active"), F.col("cohort_size")).alias("retention")))


def repeat_purchase_gaps(silver_orders: DataFrame) -> DataFrame:
    """Per customer: orders, first and last order, mean and longest gap in days.

    The mean gap telescopes to (last - first) / (orders - 1). The longest gap
    needs each order's predecessor, found per (customer, day) with a small
    boundary fix-up so a shared account is spread over many tasks.
    """
    dated = _dated(silver_orders).select("order_customer_id", "order_date", "source_line")
    paired = with_previous(dated, "order_customer_id", ["order_date", "source_line"],
                           ["order_date"], F.to_date("order_date"))
    gap = days_between(F.col("order_date"), F.col("prev.order_date"))
    return (paired.groupBy("order_customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.min("order_date").alias("first_order"),
                 F.max("order_date").alias("last_order"),
                 F.max(gap).alias("max_gap_days"))
            .select(F.col("order_customer_id").alias("customer_id"), "orders", "first_order",
                    "last_order",
                    F.try_divide(days_between(F.col("last_order"), F.col("first_order")),
                                 (F.col("orders") - 1).cast("double")).alias("mean_gap_days"),
                    "max_gap_days"))


def _score(worse: Column, n: Column) -> Column:
    # least() would skip a NULL count and give the top score.
    return F.when(worse.isNotNull(), F.least(F.lit(1) + F.floor(F.lit(5) * worse / n), F.lit(5))).cast("long")


def rfm_scores(silver_orders: DataFrame, as_of: datetime) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1 to 5.

    A score is 1 + floor(5 w / n), capped at 5, where w counts the customers
    strictly worse on that measure. The counts are exact and computed without
    a single-task sort of all customers.
    """
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    per_customer = (_dated(silver_orders).groupBy("order_customer_id")
                    .agg(F.max("order_date").alias("__last"),
                         F.count(F.lit(1)).alias("frequency"),
                         F.coalesce(F.sum("order_value_usd"), F.lit(0.0)).alias("monetary"))
                    .select(F.col("order_customer_id").alias("customer_id"),
                            F.floor(days_between(as_of_ts, F.col("__last"))).cast("long").alias("recency_days"),
                            "frequency", "monetary")
                    .withColumn("__neg_recency", -F.col("recency_days")))
    # Customers are found again by their values. A sum of doubles can differ in
    # its last digit when it is computed again, so the figures are stored first.
    path = new_run_dir(silver_orders.sparkSession, "rfm_scores")
    write_overwrite(per_customer, path)
    per_customer = silver_orders.sparkSession.read.schema(per_customer.schema).parquet(path)
    ranked = count_strictly_below_many(per_customer, "customer_id", {
        "__neg_recency": "__r_worse", "frequency": "__f_worse", "monetary": "__m_worse"})
    total = per_customer.agg(F.count(F.lit(1)).alias("__n"))
    scored = ranked.crossJoin(F.broadcast(total))
    n = F.col("__n")
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        _score(F.col("__r_worse"), n).alias("r_score"),
        _score(F.col("__f_worse"), n).alias("f_score"),
        _score(F.col("__m_worse"), n).alias("m_score"))


def store_count_by_region(dim_stores: DataFrame) -> DataFrame:
    """Stores and mean years open per normalised region and opening year."""
    return (dim_stores.groupBy("region", F.year("open_date").cast("long").alias("open_year"))
            .agg(F.count(F.lit(1)).alias("stores"), F.avg("years_open").alias("avg_years_open")))


def currency_exposure_monthly(silver_orders: DataFrame) -> DataFrame:
    """Orders and USD, GBP and EUR order value per month as the Silver job converted them."""
    return (_dated(silver_orders)
            .groupBy(month_start(F.col("order_date")).alias("month_start"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_value_usd").alias("usd"),
                 F.sum("order_value_gbp").alias("gbp"),
                 F.sum("order_value_eur").alias("eur")))


# Days whose sketch estimate is below this are recounted exactly.
EXACT_BELOW = 150


def approx_distinct_customers_daily(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per order day from all landed lines, by HyperLogLog++ sketch.

    The sketch has a relative standard deviation of ``rsd``; days whose
    estimate is small are recounted exactly, which only touches those days'
    few customers.
    """
    dated = (order_lines
             .select(F.to_date(parse_order_time(F.col("order_date_dateorders"))).alias("order_day"),
                     "order_customer_id")
             .where(F.col("order_day").isNotNull()))
    estimates = dated.groupBy("order_day").agg(
        F.approx_count_distinct("order_customer_id", rsd).alias("estimate"))
    small_days = estimates.where(F.col("estimate") < EXACT_BELOW).select("order_day")
    exact = (dated.join(small_days, "order_day", "left_semi")
             .groupBy("order_day")
             .agg(F.count_distinct("order_customer_id").alias("exact")))
    return (estimates.join(exact, "order_day", "left")
            .select("order_day", F.coalesce("exact", "estimate").cast("long").alias("customers")))


def approx_delay_quantiles(stg_shipping: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of shipping delay per shipping mode."""
    q = F.percentile_approx("shipping_delay_days", [0.5, 0.9, 0.99], accuracy)
    return (stg_shipping.where(F.col("shipping_delay_days").isNotNull())
            .groupBy("shipping_mode")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
            .select("shipping_mode", "n",
                    F.col("__q")[0].cast("long").alias("p50"),
                    F.col("__q")[1].cast("long").alias("p90"),
                    F.col("__q")[2].cast("long").alias("p99")))


def category_return_rate(silver_orders: DataFrame, silver_returns: DataFrame) -> DataFrame:
    """Orders, returned orders, return rate and refunds per product category.

    A return counts for the order whose id equals its order id exactly; an
    order returned several times counts once among returned orders, while all
    of its refunds are summed. Returns matching no order are left out.
    """
    orders = silver_orders.select(F.col("order_id").cast("string").alias("order_key"), "category_name")
    refunds = (silver_returns.where(F.col("order_id").isNotNull())
               .groupBy(F.col("order_id").alias("order_key"))
               .agg(F.count(F.lit(1)).alias("returns"), F.sum("refund_amount").alias("refunds")))
    joined = orders.join(refunds, "order_key", "left")
    return (joined.groupBy("category_name")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("returns").alias("returned_orders"),
                 F.sum("refunds").alias("refund_total"))
            .select("category_name", "orders", "returned_orders",
                    _ratio(F.col("returned_orders"), F.col("orders")).alias("return_rate"),
                    "refund_total"))


def late_delivery_by_region(silver_orders: DataFrame) -> DataFrame:
    """Late-delivery share and mean shipping delay per order region and shipping mode."""
    delay = F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")
    return (silver_orders.groupBy("order_region", "shipping_mode")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("late_delivery_risk") == 1).alias("late_orders"),
                 F.avg(delay).alias("avg_delay_days"))
            .select("order_region", "shipping_mode", "orders", "late_orders",
                    _ratio(F.col("late_orders"), F.col("orders")).alias("late_share"),
                    "avg_delay_days"))


def segment_revenue_monthly(silver_orders: DataFrame) -> DataFrame:
    """Orders and USD revenue per customer segment and month."""
    return (_dated(silver_orders)
            .groupBy("customer_segment", month_start(F.col("order_date")).alias("month_start"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_value_usd").alias("revenue_usd")))


def complaint_rate_by_late_orders(silver_orders: DataFrame, silver_complaints: DataFrame) -> DataFrame:
    """Do late deliveries drive complaints: customers grouped by their number of late orders.

    Per customer id (as text, as complaints carry it): orders and late orders
    from Silver orders; a customer complained when some complaint carries the
    same id. Per number of late orders: customers, complaining customers and
    their share. Both sides are aggregated to one row per customer before the
    join, so a shared account is one row there.
    """
    per_customer = (silver_orders.where(F.col("order_customer_id").isNotNull())
                    .groupBy(F.col("order_customer_id").cast("string").alias("customer_id"))
                    .agg(F.count_if(F.col("late_delivery_risk") == 1).alias("late_orders")))
    complained = (silver_complaints.where(F.col("customer_id").isNotNull())
                  .select("customer_id").distinct().withColumn("__complained", F.lit(True)))
    joined = per_customer.join(complained, "customer_id", "left")
    return (joined.groupBy("late_orders")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count("__complained").alias("complaining_customers"))
            .select("late_orders", "customers", "complaining_customers",
                    _ratio(F.col("complaining_customers"), F.col("customers")).alias("complaint_rate")))


def products_bought_together(order_lines: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance.

    ``lift`` is the share of orders holding both over the product of their own
    shares: 1 is chance. Repeated lines and quantities don't matter.
    """
    held = order_lines.where("order_id IS NOT NULL AND product_card_id IS NOT NULL").select(
        "order_id", F.col("product_card_id").alias("product_a")).distinct()
    # An order holds a handful of products, so this join only multiplies rows a little.
    pairs = (held.join(held.withColumnRenamed("product_a", "product_b"), "order_id")
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    orders_a = held.groupBy("product_a").agg(F.count(F.lit(1)).alias("orders_a"))
    orders_b = orders_a.withColumnsRenamed({"product_a": "product_b", "orders_a": "orders_b"})
    total = F.broadcast(held.agg(F.count_distinct("order_id").alias("__n")))
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return (pairs.join(orders_a, "product_a").join(orders_b, "product_b").crossJoin(total)
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * F.col("__n") / expected).alias("lift")))


def currency_effect_monthly(silver_orders: DataFrame, fx_rate_docs: DataFrame, run_day: date) -> DataFrame:
    """Monthly sales in each tracked currency at the order days' rates and at the run day's.

    A day's rate is the latest known by then. Orders from before a currency's first
    rate count as ``unrated`` and are in neither sum. Orders are summed per day first,
    so what is matched with rates is one row per day and currency.
    """
    days = (silver_orders.where("order_date IS NOT NULL AND sales IS NOT NULL")
            .groupBy(F.col("order_date").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("__n"), F.sum("sales").alias("__sales")))
    rates = daily_rates(fx_rate_docs)
    run_rates = (rates.where(F.col("run_date") <= F.lit(run_day))
                 .groupBy("currency").agg(F.max_by("rate", "run_date").alias("__run_rate")))
    currencies = F.explode(F.array(*[F.lit(c) for c in TRACKED_CURRENCIES])).alias("currency")
    events = days.select(currencies, "day", "__n", "__sales").unionByName(
        rates.select("currency", F.col("run_date").alias("day"), "rate"), allowMissingColumns=True)
    # Peers of the same day are in the frame, so a day's own rate counts.
    known = Window.partitionBy("currency").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rated = (events.withColumn("__rate", F.last("rate", ignorenulls=True).over(known))
             .where(F.col("__n").isNotNull())
             # At most one row per tracked currency.
             .join(F.broadcast(run_rates), "currency", "left"))
    has_rate = F.col("__rate").isNotNull()
    return (rated.groupBy(month_start(F.col("day")).alias("month_start"), "currency")
            .agg(F.sum(F.when(has_rate, F.col("__n")).otherwise(0)).alias("orders"),
                 F.sum(F.when(has_rate, 0).otherwise(F.col("__n"))).alias("unrated"),
                 F.sum(F.col("__sales") * F.col("__rate")).alias("at_day_rates"),
                 F.sum(F.when(has_rate, F.col("__sales") * F.col("__run_rate"))).alias("at_run_rate")))
