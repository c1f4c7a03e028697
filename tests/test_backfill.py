"""Merging late samples into the stored ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.operators import store
from larder.session import fresh_path

SCHEMA = "pod STRING, ts STRING, value DOUBLE"


def _samples(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).select(
        F.lit("m").alias("metric"), F.lit("n").alias("namespace"), "pod", F.lit("main").alias("container"),
        F.create_map(F.lit("instance"), F.lit("a")).alias("labels"), F.col("ts").cast("timestamp").alias("ts"), "value")


def test_backfill_merges_once_and_leaves_other_days_alone(spark):
    location = fresh_path(spark, "backfill-test")
    database = "larder_" + location.rsplit("-", 1)[-1]
    store.ensure_database(spark, database, location)
    table = f"{database}.samples"
    store.create(_samples(spark, [("a", "2026-02-01 10:00:00", 1.0), ("a", "2026-02-02 10:00:00", 5.0)]), table)
    late = _samples(spark, [
        ("a", "2026-02-02 10:00:00", 7.0), ("b", "2026-02-02 11:00:00", 2.0), ("b", "2026-02-02 11:00:00", 3.0),
        ("c", "2026-02-03 00:00:00", 4.0), ("d", "2026-02-01 12:00:00", None), ("d", "2026-02-01 12:00:00", float("nan"))])

    def state():
        return sorted((r.pod, str(r.ts), r.value, r.backfilled) for r in spark.table(table).collect())

    def files(day):
        return set(spark.table(table).where(F.col("day") == day).inputFiles())

    untouched = files("2026-02-01")
    want = [("a", "2026-02-01 10:00:00", 1.0, False), ("a", "2026-02-02 10:00:00", 7.0, False),
            ("b", "2026-02-02 11:00:00", 3.0, True), ("c", "2026-02-03 00:00:00", 4.0, True)]
    for _ in range(2):
        days = store.backfill(spark, table, late, fresh_path(spark, "merged"))
        assert [d.isoformat() for d in days] == ["2026-02-02", "2026-02-03"]
        assert state() == want
        assert files("2026-02-01") == untouched
    assert store.backfill(spark, table, late.where("pod = 'd'"), fresh_path(spark, "merged")) == []
    assert state() == want
