"""Tests of the star schema: missing keys, repeated keys and references that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

# The key of each analytics table.
KEYS = {
    "dim_customers": "customer_id",
    "dim_products": "product_id",
    "dim_stores": "store_id",
    "dim_dates": "date_id",
    "fct_orders": "order_id",
    "fct_returns": "return_id",
    "fct_shipping_performance": "order_id",
}

# Table and column, and the table whose key it refers to.
REFERENCES = (
    ("fct_orders", "customer_id", "dim_customers"),
    ("fct_orders", "order_date", "dim_dates"),
    ("fct_returns", "order_id", "fct_orders"),
    ("fct_shipping_performance", "order_id", "fct_orders"),
)


def tested_columns(table: str) -> list[str]:
    """The columns of an analytics table that the tests read."""
    return list(dict.fromkeys([KEYS[table], *[column for name, column, _ in REFERENCES if name == table]]))


def _counts(tables: dict[str, DataFrame], table: str, column: str) -> DataFrame:
    """Rows per value of a column: a value's many rows are one row from here on."""
    value = F.col(column)
    if table == "fct_orders" and column == "order_date":
        value = value.cast("date")
    return tables[table].groupBy(value.alias("v")).agg(F.count(F.lit(1)).alias("n"))


def star_schema_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per test over the analytics ``tables``, given by name; failures are reported, not raised."""
    filled, repeated = F.col("v").isNotNull(), F.col("n") > 1

    def total(condition: Column | None = None) -> Column:
        rows = F.col("n") if condition is None else F.when(condition, F.col("n"))
        return F.coalesce(F.sum(rows), F.lit(0)).cast("long")

    def result(test: str, tested: Column, failures: Column) -> Column:
        return F.struct(F.lit(test).alias("test"), tested.alias("tested"), failures.alias("failures"))

    parts = []
    for table, key in KEYS.items():
        tests = F.array(result("not_null", total(), total(~filled)),
                        result("unique", total(filled), total(filled & repeated)))
        parts.append(_counts(tables, table, key).agg(tests.alias("t"))
                     .select(F.lit(table).alias("table_name"), F.lit(key).alias("column"), F.explode("t").alias("t")))
    for table, column, target in REFERENCES:
        keys = tables[target].select(F.col(KEYS[target]).alias("v"), F.lit(True).alias("found")).distinct()
        matched = _counts(tables, table, column).where(filled).join(keys, "v", "left")
        parts.append(matched.agg(result("relationship", total(), total(F.col("found").isNull())).alias("t"))
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column"), "t"))
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column", "t.*", (F.col("t.failures") == 0).alias("passed"))
