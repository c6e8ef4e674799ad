"""Cleaning of source column names for Bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Characters dropped from a column name; each space becomes an underscore.
DROPPED_NAME_CHARS = "(),;={}\t\n"


class ColumnNameCollision(ValueError):
    """Two cleaned column names are equal ignoring case."""


def clean_column_name(name: str) -> str:
    """`order date (DateOrders)` -> `order_date_DateOrders`; case is kept."""
    kept = "".join(ch for ch in name if ch not in DROPPED_NAME_CHARS)
    return kept.replace(" ", "_")


def collisions(names: list[str]) -> set[str]:
    """Cleaned names that another column shares, ignoring case."""
    seen: dict[str, int] = {}
    for name in names:
        key = clean_column_name(name).lower()
        seen[key] = seen.get(key, 0) + 1
    return {clean_column_name(n) for n in names if seen[clean_column_name(n).lower()] > 1}


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its cleaned name in one projection; fail on collisions."""
    clash = collisions(df.columns)
    if clash:
        raise ColumnNameCollision(f"cleaned column names collide ignoring case: {sorted(clash)}")
    return df.toDF(*[clean_column_name(c) for c in df.columns])
