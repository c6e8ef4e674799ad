"""Parsing and calendar arithmetic for order, return and store dates."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, functions as F

# Formats of order and shipping date text, tried in this order: the export's
# month/day/year form, then ISO. Anything else is a missing date.
ORDER_TIME_FORMATS = ("M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")


def parse_order_time(text: Column) -> Column:
    """Parse order or shipping time text to a timestamp without zone; NULL when unreadable."""
    # Read as UTC and counted from the epoch, so the session's zone, with its
    # missing and repeated hours, plays no part.
    parsed = [F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X")) for fmt in ORDER_TIME_FORMATS]
    seconds = F.unix_seconds(F.coalesce(*parsed)).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds)


def parse_iso_date(text: Column) -> Column:
    """A date from strict ``yyyy-MM-dd`` text naming a real day, else NULL."""
    well_formed = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(well_formed, F.try_to_date(text, "yyyy-MM-dd"))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Month, quarter and year as longs (NULL with the date) and a weekend flag."""
    return {
        "order_month": F.month(ts).cast("long"),
        "order_quarter": F.quarter(ts).cast("long"),
        "order_year": F.year(ts).cast("long"),
        # Saturday or Sunday; a missing date is not a weekend.
        "is_weekend": F.coalesce(F.dayofweek(ts).isin(1, 7), F.lit(False)),
    }


def week_start(d: Column) -> Column:
    """Monday of the ISO week holding the date."""
    return F.date_trunc("week", d).cast("date")


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d.cast("date"), "month")


def age_in_whole_days(d: Column, as_of: datetime) -> Column:
    """|floor((midnight of d - as_of) in days)|, fractions counted; NULL when d is NULL."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(as_of).cast("timestamp_ntz"),
                              d.cast("timestamp_ntz"))
    return F.abs(F.floor(micros / F.lit(86_400_000_000.0))).cast("long")


def calendar_years_between(d: Column, as_of: datetime | date) -> Column:
    """Calendar-year boundaries crossed from d to as_of: 2020-12-31 to 2021-01-01 is 1."""
    return (F.lit(as_of.year) - F.year(d)).cast("long")


def days_between(later: Column, earlier: Column) -> Column:
    """Fractional days between two timestamps (minutes count)."""
    seconds = F.timestamp_diff("SECOND", earlier, later)
    return seconds / F.lit(86_400.0)


def iso_text(as_of: datetime) -> str:
    """Audit stamp text of a run time, e.g. 2024-02-01T06:00:00."""
    return as_of.isoformat()


def calendar_attributes(d: Column) -> dict[str, Column]:
    """Calendar columns of the date dimension; Sunday is weekday 0, names are 3 letters."""
    weekday = (F.dayofweek(d) - 1).cast("long")
    return {
        "year": F.year(d).cast("long"),
        "month": F.month(d).cast("long"),
        "day": F.dayofmonth(d).cast("long"),
        "quarter": F.quarter(d).cast("long"),
        "week_of_year": F.weekofyear(d).cast("long"),
        "day_of_week": weekday,
        "day_name": F.dayname(d),
        "month_name": F.monthname(d),
        "is_weekend": weekday.isin(0, 6),
    }
