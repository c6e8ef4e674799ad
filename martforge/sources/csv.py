"""Header CSV landing files: replaceable extracts and schema-checked scans.

Written files are UTF-8 (or the encoding given), fields are quoted where
needed with inner quotes doubled, spaces are kept, NULL is an empty unquoted
field and empty text is ``""``. Reading reverses this exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from martforge.sources.tables import observe_rows

# Cell texts read as NULL in addition to an empty unquoted field.
NULL_MARKERS = ("NA", "None", "null", "NaN")

# Fields may hold line breaks, so a file is read by one task. This keeps files small however large the tasks
# that write them.
MOST_ROWS_PER_FILE = 100_000

# Stands in for a quoted empty field while reading, so it is not confused
# with NULL; no landing text contains this character.
_EMPTY_SENTINEL = "\u0000"


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> int:
    """Replace the CSV files at ``path`` with ``df``; an empty input leaves them in place.

    Returns the rows written, counted during the write (0 when skipped).
    """
    if df.isEmpty():
        return 0
    observed, observation = observe_rows(df)
    (observed.write.mode("overwrite")
       .option("header", True)
       .option("quote", '"')
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("encoding", encoding)
       .option("maxRecordsPerFile", MOST_ROWS_PER_FILE)
       .csv(path))
    return int(observation.get["rows"])


def _as_text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def read_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8",
             null_markers: tuple[str, ...] = (), multi_line: bool = True) -> DataFrame:
    """Read header CSV with a declared schema; a record that does not fit fails the read.

    Cells are first read as text so that NULL markers can be honoured in any
    column; the header must match the declared names. Text equal to a marker
    becomes NULL, then each column is cast strictly (ANSI), so a value that
    does not fit its type raises instead of being dropped. NaN becomes NULL.
    ``multi_line`` allows quoted line breaks but makes each file one task;
    turn it off for large extracts whose fields have none.
    """
    text = (spark.read.schema(_as_text_schema(schema))
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("emptyValue", _EMPTY_SENTINEL)
            .option("encoding", encoding)
            .csv(path))
    cols = []
    for field in schema.fields:
        col = F.col(f"`{field.name}`")
        col = F.when(col == F.lit(_EMPTY_SENTINEL), F.lit("")).otherwise(col)
        if null_markers:
            col = F.when(col.isin(*null_markers), F.lit(None).cast("string")).otherwise(col)
        if isinstance(field.dataType, T.StringType):
            typed = col
        else:
            typed = col.cast(field.dataType)
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                typed = F.nanvl(typed, F.lit(None).cast(field.dataType))
        cols.append(typed.alias(field.name))
    return text.select(*cols)


def extract_summary(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    schema = T.StructType([T.StructField("entity", T.StringType(), False),
                           T.StructField("rows", T.LongType(), False)])
    return spark.createDataFrame(counts, schema)
