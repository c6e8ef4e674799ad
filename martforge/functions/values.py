"""Missing values, ratios and money."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T


def nan_to_null(col: Column) -> Column:
    """NaN is a missing value in every job: turn it into NULL."""
    return F.nanvl(col, F.lit(None).cast("double"))


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double or float column, keeping column order.

    Built as one list of SQL expressions, so a wide table costs one call to
    the JVM rather than one per column.
    """
    exprs = []
    for field in df.schema.fields:
        name = quote(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            sql_type = field.dataType.simpleString()
            exprs.append(f"nanvl({name}, CAST(NULL AS {sql_type})) AS {name}")
        else:
            exprs.append(name)
    return df.selectExpr(*exprs)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    return F.try_divide(numerator, denominator)


def refund_rate_pct(refund: Column, order_value: Column) -> Column:
    """Refund as a percentage of the order value, rounded half away from zero to 2 places."""
    return F.round(safe_ratio(refund, order_value) * F.lit(100.0), 2)
