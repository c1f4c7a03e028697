"""Named jobs showing the table sinks: replacing writes and key-distributed layout."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import fresh_path, read_table
from larder.sources.tables import overwrite

log = logging.getLogger(__name__)

PARTS = 16


def overwrite_table_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the products twice to one target; the second write replaces the first.

    Writing the target from a read of itself is refused before anything is
    written.
    """
    products = read_table(spark, tables_dir, "product_facts")
    target = fresh_path(spark, "products_raw")
    overwrite(products, target)
    overwrite(products, target)
    try:
        overwrite(spark.read.parquet(target), target)
    except ValueError as refused:
        log.info("%s", refused)
    else:
        raise AssertionError("a write onto its own source was not refused")
    return spark.read.parquet(target)


def distribute_by_id(spark: SparkSession, tables_dir: str, parts: int = PARTS) -> DataFrame:
    """Write the products hash-partitioned by id into ``parts`` files; ``(id, part)`` per row."""
    products = read_table(spark, tables_dir, "product_facts")
    target = fresh_path(spark, "products_by_id")
    overwrite(products, target, distribute_by="id", parts=parts)
    written = spark.read.parquet(target)
    part = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int")
    return written.select("id", part.alias("part"))
