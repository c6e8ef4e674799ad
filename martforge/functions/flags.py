"""Text flags, tiers and normalisation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Texts that mean "resolved", compared after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")


def parse_truthy(text: Column) -> Column:
    """Boolean from free text: true for the words above; false for anything else, empty or NULL."""
    return F.coalesce(F.lower(F.trim(text)).isin(*TRUE_WORDS), F.lit(False))


def upper_is_true(text: Column) -> Column:
    """True only when the upper-cased text is TRUE; NULL is false."""
    return F.upper(text).eqNullSafe(F.lit("TRUE"))


def price_tier(price: Column) -> Column:
    """Budget below 50, Mid-range from 50 to 200 inclusive, Premium otherwise (NULL too)."""
    return (F.when(price < 50, F.lit("Budget"))
            .when(price.between(50, 200), F.lit("Mid-range"))
            .otherwise(F.lit("Premium")))


def is_on_time(status: Column) -> Column:
    """True only for the exact status Shipping on time."""
    return status.eqNullSafe(F.lit("Shipping on time"))


def normalize_text(text: Column) -> Column:
    """Trim outer spaces and upper-case; NULL stays NULL."""
    return F.upper(F.trim(text))
