"""The clean sample store: a catalog table of samples partitioned by UTC day.

``ingest`` quarantines unusable values, keeps one row per sample key with the
largest value, and replaces the store table; ``drop_expired_days`` enforces
retention by dropping whole day partitions through the catalog, so a day is
either kept with every row or removed entirely.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.series import sorted_label_entries
from larder.functions.timegrid import DAY_US, from_micros, micros
from larder.functions.values import finite, present

STORE_COLUMNS = ["metric", "namespace", "pod", "container", "labels", "ts", "value", "day"]
SAMPLE_KEY = ["metric", "namespace", "pod", "container", "labels", "ts"]


def utc_day(ts: str = "ts"):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(DAY_US)).cast("int"))


def usable(value: str = "value"):
    """A sample value the store accepts: finite and not negative."""
    return finite(F.col(value)) & (F.col(value) >= 0)


def dedupe_samples(df: DataFrame) -> DataFrame:
    """One row per (metric, namespace, pod, container, labels, ts) with the largest value.

    Label maps are compared as whole maps through their sorted entries, since
    a map cannot be a grouping key.
    """
    keyed = df.select("metric", "namespace", "pod", "container",
                      sorted_label_entries("labels").alias("_entries"), "ts", "value")
    agg = keyed.groupBy("metric", "namespace", "pod", "container", "_entries", "ts").agg(
        F.max("value").alias("value"))
    return agg.select("metric", "namespace", "pod", "container",
                      F.map_from_entries("_entries").alias("labels"), "ts", "value")


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a catalog database stored at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def ingest(samples: DataFrame, table: str, quarantine_table: str) -> None:
    """Replace ``table`` with the clean samples, partitioned by day, and
    ``quarantine_table`` with the rows whose value is NULL, NaN, infinite or negative."""
    bad = samples.where(~F.coalesce(usable(), F.lit(False)))
    bad.write.mode("overwrite").format("parquet").saveAsTable(quarantine_table)
    clean = dedupe_samples(samples.where(usable())).withColumn("day", utc_day())
    # Rebalance by day: each task holds rows of one day, adaptive execution
    # splits a large day over several tasks and merges small ones, so every
    # day folder gets files of about the advisory partition size.
    clean.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").format("parquet").saveAsTable(table)


def create(samples: DataFrame, table: str) -> None:
    """Make a store that can take late samples from clean, distinct ``samples``; none of them is marked as backfilled."""
    rows = samples.select(*SAMPLE_KEY, "value", F.lit(False).alias("backfilled"), utc_day().alias("day"))
    rows.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").format("parquet").saveAsTable(table)


def backfill(spark: SparkSession, table: str, late: DataFrame, folder: str) -> list[date]:
    """Merge late samples into a store made by ``create``; returns the days that changed hands.

    Of a stored and a late sample with the same key the largest value stays;
    ``backfilled`` marks samples that the store did not hold before.  Late
    rows without a value are dropped.

    The merged days are written below ``folder``, a new one for each run, and
    the catalog is then pointed at them day by day.  A day is thus always
    whole, a run that stops can be repeated, and merging the same rows again
    changes nothing.  Days without late samples are neither read nor written.
    The replaced files stay where they are.
    """
    late = late.where(present(F.col("value"))).withColumn("day", utc_day())
    days = sorted(r["day"] for r in late.select("day").distinct().collect())
    if not days:
        return []
    stored = spark.table(table).where(F.col("day").isin(days))
    key = ["metric", "namespace", "pod", "container", "_entries", "ts", "day"]
    entries = sorted_label_entries("labels").alias("_entries")
    rows = stored.withColumn("_entries", entries).select(*key, "value", "backfilled").union(
        late.withColumn("_entries", entries).select(*key, "value", F.lit(None).cast("boolean")))
    merged = rows.groupBy(*key).agg(
        F.max("value").alias("value"), F.coalesce(F.bool_or("backfilled"), F.lit(True)).alias("backfilled"))
    merged = merged.withColumn("labels", F.map_from_entries("_entries")).select(*SAMPLE_KEY, "value", "backfilled", "day")
    merged.hint("rebalance", "day").write.partitionBy("day").parquet(folder)
    for day in days:
        partition = f"PARTITION (day = DATE'{day.isoformat()}')"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition}")
        spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{folder}/day={day.isoformat()}'")
    spark.catalog.refreshTable(table)
    return days


def expired_days(spark: SparkSession, table: str, as_of_us: int, period_us: int) -> list:
    """Days whose samples all lie at or before ``as_of - period``.

    A day before the cut's own has expired by definition, so the catalog's
    list of partitions decides; only the cut's own day is read.
    """
    cut_us = as_of_us - period_us
    cut_day = (datetime(1970, 1, 1) + timedelta(microseconds=cut_us)).date()
    days = [date.fromisoformat(r[0].partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    expired = [day for day in days if day < cut_day]
    if cut_day in days:
        own = spark.table(table).where(F.col("day") == F.lit(cut_day))
        if own.where(F.col("ts") > from_micros(F.lit(cut_us))).isEmpty():
            expired.append(cut_day)
    return sorted(expired)


def drop_expired_days(spark: SparkSession, table: str, as_of_us: int, period_us: int) -> list:
    """Drop every expired day partition of ``table``; reruns drop nothing further."""
    days = expired_days(spark, table, as_of_us, period_us)
    for day in days:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (day = DATE'{day.isoformat()}')")
    return days
