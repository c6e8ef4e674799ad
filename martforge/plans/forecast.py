"""Weekly demand per product category, forecast by the mean of recent weeks.

How many weeks the mean covers is chosen by what would have served best before:
every length is tried on earlier periods of the same history. All but the first
two steps work on one row per category and week.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, functions as F

from martforge.functions.dates import parse_order_time, week_start
from martforge.operators.dedup import keep_first

# Lengths of the mean that are tried, in weeks. One week repeats the last week.
SPANS = (1, 4, 8, 13, 26, 52)

# Earlier periods, as long as the forecast, on which they are tried.
TRIALS = 6


def _weekly(lines: DataFrame, first_week: date) -> DataFrame:
    """Units per category and week, weeks numbered from ``first_week``; an item repeated in the export counts once."""
    sold = keep_first(lines.where(F.col("order_item_id").isNotNull()), ["order_item_id"], ["source_line"])
    week = (F.datediff(week_start(F.col("day")), F.lit(first_week)) / 7).cast("int")
    return (sold.where("category_name IS NOT NULL AND day IS NOT NULL")
            .groupBy("category_name", week.alias("week"))
            .agg(F.coalesce(F.sum("order_item_quantity"), F.lit(0)).alias("units")))


def _mean_before(start: int, span: Column) -> Column:
    """Mean weekly units of the ``span`` weeks before week ``start``; weeks without sales count as 0."""
    inside = (F.col("week") < start) & (F.col("week") >= F.lit(start) - span)
    return F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0)) / F.first(span)


def demand_forecast(order_lines: DataFrame, first_week: date, weeks: int) -> DataFrame:
    """Forecast and actual units per category for ``weeks`` weeks from the Monday ``first_week``.

    Covers categories with a line dated before ``first_week``. Forecasts read only such
    lines. Categories without sales in the history get 0.
    """
    lines = order_lines.select("source_line", "order_item_id", "category_name", "order_item_quantity",
                               parse_order_time(F.col("order_date_dateorders")).cast("date").alias("day"))
    before = lines.where(F.col("day") < F.lit(first_week))
    history = _weekly(before, first_week)
    spans = history.withColumn("span", F.explode(F.array(*[F.lit(s) for s in SPANS])))

    errors = []
    for trial in range(1, TRIALS + 1):
        start = -trial * weeks
        inside = (F.col("week") >= start) & (F.col("week") < start + weeks)
        units = F.when(inside, F.col("units")).otherwise(0).cast("double")
        # Sum over the weeks of (units - mean)^2, weeks without sales included.
        errors.append((F.sum(units * units), F.sum(units), _mean_before(start, F.col("span"))))
    squares = [square - 2 * mean * total + weeks * mean * mean for square, total, mean in errors]
    best = (spans.groupBy("category_name", "span").agg(sum(squares[1:], squares[0]).alias("error"))
            .groupBy("span").agg(F.sum("error").alias("error"))
            .agg(F.min_by("span", F.struct("error", "span")).alias("span")))

    # One row.
    level = (history.crossJoin(F.broadcast(best)).groupBy("category_name")
             .agg(_mean_before(0, F.col("span")).alias("forecast_units")))
    wanted = (before.where(F.col("category_name").isNotNull()).select("category_name").distinct()
              .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1)))))
    return (wanted.join(level, "category_name", "left")
            .join(_weekly(lines, first_week), ["category_name", "week"], "left")
            .select("category_name", F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start"),
                    F.coalesce("forecast_units", F.lit(0.0)).alias("forecast_units"),
                    F.coalesce("units", F.lit(0)).cast("long").alias("actual_units")))
