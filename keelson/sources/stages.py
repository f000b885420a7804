"""File stages: folders of landed CSV or JSON files read with fixed parse options.

A stage binds a folder to its format: CSV with one header line, optional double-quote
quoting (a quote inside a quoted field is doubled) and the NULL tokens ``''``,
``NULL`` and ``null``. Spark's ``nullValue`` takes a single token, so the other tokens
are mapped to NULL after the read, in the same projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_TOKENS = ("", "NULL", "null")

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}


def null_tokens_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Map the stage's NULL tokens to NULL in string columns."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c)) for c in cols})


def read_csv_stage(spark: SparkSession, path: str, schema: StructType, corrupt_column: str | None = None,
                   **options: str) -> DataFrame:
    """Batch read of a CSV stage with a fixed schema (no inference); ``options`` add to the stage's."""
    reader = spark.read.options(**CSV_OPTIONS | options).schema(schema)
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    df = reader.csv(path)
    data_cols = [f.name for f in schema.fields if f.name != corrupt_column and isinstance(f.dataType, StringType)]
    return null_tokens_to_null(df, data_cols)


def read_json_stage(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """One row per element of a top-level JSON array per file (files are read in parallel)."""
    reader = spark.read.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write records as JSON Lines (one object per line)."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
