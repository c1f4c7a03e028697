"""Reading delimited text files as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, **options) -> DataFrame:
    """Read CSV files whose first line names the columns.

    Without ``schema`` the column types are inferred (one extra pass over
    the files): ``0012`` becomes the integer 12, one non-numeric value such
    as ``n/a`` makes a whole column text, and empty fields are NULL.  Give a
    ``schema`` for large inputs to skip the inference pass.  Other reader
    options (``sep``, ``quote``, ``escape``, ...) pass through unchanged.
    """
    reader = spark.read.option("header", "true")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)
