"""Named jobs over the raw CSV export lines and the end-to-end segmentation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.prepare import with_row_id
from larder.plans import stages
from larder.session import fresh_path, read_table
from larder.sources import export_csv
from larder.sources.tables import overwrite

LINES = "product_export_lines"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES)


def export_line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers, blanks, records, malformed lines, repeats, BOM and CRLF per export file."""
    return export_csv.quality_report(_lines(spark, tables_dir))


def infer_export_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names of the export header with the type the ingest job gives each."""
    lines = _lines(spark, tables_dir)
    names = export_csv.header_names(lines)
    types = export_csv.infer_types(export_csv.records(lines, len(names)), len(names))
    named = spark.createDataFrame(list(enumerate(names, start=1)), "position INT, column_name STRING")
    return types.join(named, "position").select("position", "column_name", "inferred_type")


def ingest_product_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw products table: every data line parsed with the inferred types, plus an id, written and read back."""
    target = fresh_path(spark, "products_raw")
    overwrite(stages.ingest(_lines(spark, tables_dir)), target)
    return spark.read.parquet(target)


def add_surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A unique 64-bit id for every export line, written once and read back."""
    target = fresh_path(spark, "export_line_ids")
    overwrite(with_row_id(_lines(spark, tables_dir)).select("file_name", "line_no", "id"), target)
    return spark.read.parquet(target)


def segment_products_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, features, clustering and publishing from the export lines; the final table."""
    root = fresh_path(spark, "segmentation")
    final = stages.segment_end_to_end(spark, os.path.join(tables_dir, f"{LINES}.parquet"), root)
    return spark.read.parquet(final).select("id", F.col("prediction").cast("int"))


def resume_segmentation_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restartable deterministic segmentation of the products; the final clustered table."""
    root = fresh_path(spark, "resumable-segmentation")
    products = read_table(spark, tables_dir, "product_facts")
    final = stages.resumable_segmentation(spark, products, root)
    return spark.read.parquet(final).select("id", "prediction")
