"""Writes that replace a table, quarantined rows, long quoted fields and split series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.operators import products, samples
from larder.plans.segmentation import build_features
from larder.sources import export_csv, tables


def test_cached_source_is_refused_and_kept(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(100).write.parquet(path)
    cached = spark.read.parquet(path).where("id < 50").persist()
    cached.count()
    with pytest.raises(ValueError, match="source"):
        tables.overwrite(cached, path)
    cached.unpersist()
    assert spark.read.parquet(path).count() == 100


def test_failed_write_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.overwrite(spark.range(100), path)
    with pytest.raises(Exception, match="made to fail"):
        tables.overwrite(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id")), path)
    assert spark.read.parquet(path).count() == 100
    tables.overwrite(spark.range(7), path)
    assert spark.read.parquet(path).count() == 7


def test_failed_last_step_names_the_whole_new_rows(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.overwrite(spark.range(100), path)
    lists = spark.range(7).select(F.array("id").alias("ids"))  # CSV files can't hold lists
    with pytest.raises(OSError, match="whole in") as failed:
        tables.overwrite(lists, path, fmt="csv")
    assert spark.read.parquet(str(failed.value).split("'")[-2]).count() == 7


def test_text_features_are_refused_by_name(spark):
    raw = spark.createDataFrame([(1, "n/a", 1.0), (2, "250", 2.0)], "id BIGINT, energy STRING, fat DOUBLE")  # made up
    with pytest.raises(TypeError, match="energy"):
        build_features(raw, ["energy", "fat"])


def test_long_quoted_fields_are_counted_and_parsed(spark):
    long = "x," * 50_000 + '""quoted""'
    lines = [("f", 1, "a,b,c"), ("f", 2, f'1,"{long}",3'), ("f", 3, '"open,' + "y" * 100_000)]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    assert [r.fields for r in export_csv.annotate(df).orderBy("line_no").collect()] == [3, 3, 1]
    report = export_csv.quality_report(df).first()
    assert (report.lines, report.header_lines, report.records, report.malformed) == (3, 1, 1, 1)
    assert len(export_csv.records(df, 3).where("line_no = 2").first().c1) == len(long) - 2


def test_one_long_file_meets_its_header_in_many_tasks(spark):
    df = spark.range(200_000).select(F.lit("f").alias("file_name"), (F.col("id") + 1).alias("line_no"), F.lit("a,b").alias("line"))
    blocks = export_csv.with_header(export_csv.annotate(df))
    assert blocks.count() == 200_000
    assert blocks.select(F.floor(F.col("line_no") / export_csv.LINE_BLOCK)).distinct().count() > 10


def test_valid_and_quarantined_products_are_the_whole_input(spark, sf0001, tmp_path):
    df = spark.read.parquet(f"{sf0001}/product_facts.parquet")
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    products.write_validated(df, good, bad)
    both = spark.read.parquet(good).union(spark.read.parquet(bad).drop("failures"))
    assert spark.read.parquet(bad).count() > 0
    assert both.exceptAll(df).isEmpty() and df.exceptAll(both).isEmpty()
