"""Intermediate tables in the shared checkpoint folder, so that a lost executor costs one stage and not the whole job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.session import fresh_path


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and return the written table.

    The tables stay until the folder is cleaned, as Spark's own checkpoints
    do; a result that still reads one can be used at any later time.
    """
    path = fresh_path(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
