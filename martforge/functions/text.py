"""All-text copies of typed tables, as the warehouse RAW layer stores them."""

from __future__ import annotations

from pyspark.sql import DataFrame, types as T

from martforge.functions.values import quote


def text_expression(name: str, dtype: T.DataType) -> str:
    """One column as text that reads back as the same value, as a SQL expression; NULL stays NULL.

    Booleans become True or False, dates yyyy-MM-dd, timestamps
    yyyy-MM-dd HH:mm:ss, integers their digits, decimals keep their scale and
    doubles use the shortest text that parses back to the same double.
    """
    col = quote(name)
    if isinstance(dtype, T.BooleanType):
        return f"CASE WHEN {col} THEN 'True' WHEN NOT {col} THEN 'False' END AS {col}"
    if isinstance(dtype, T.DateType):
        return f"date_format({col}, 'yyyy-MM-dd') AS {col}"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return f"date_format({col}, 'yyyy-MM-dd HH:mm:ss') AS {col}"
    return f"CAST({col} AS STRING) AS {col}"


def text_columns(df: DataFrame) -> list[str]:
    """Every column of ``df`` as text under its own name, as SQL expressions."""
    return [text_expression(f.name, f.dataType) for f in df.schema.fields]


def stringify_columns(df: DataFrame) -> DataFrame:
    """Cast every column to text under its own name, in one projection and one JVM call."""
    return df.selectExpr(*text_columns(df))
