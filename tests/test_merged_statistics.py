"""Statistics that are stored in parts and merged: the feature scaler, series sketches, and records split over lines."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from larder.operators.features import NUTRIENTS, add_batches
from larder.plans import monitoring, products
from larder.sources import export_csv


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_merged_scaler_equals_refits(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = {(r.month, r.feature): r for r in products.update_feature_scaler(spark, folder).collect()}
    rows = products.drop_incomplete_rows(spark, folder).select("created_t", *NUTRIENTS).collect()
    months = sorted({r.created_t.date().replace(day=1) for r in rows})
    assert len(found) == 3 * len(months)
    for month in {months[0], months[len(months) // 2], months[-1]}:
        for name in NUTRIENTS:
            x = [r[name] for r in rows if r.created_t.date().replace(day=1) <= month]
            mean = math.fsum(x) / len(x)
            sd = math.sqrt(math.fsum((v - mean) ** 2 for v in x) / (len(x) - 1)) if len(x) > 1 else 0.0
            row = found[month, name]
            assert (row.rows, row.mean, row.stddev) == (len(x), pytest.approx(mean), pytest.approx(sd, abs=1e-9))


def test_scaler_reads_only_new_batches_and_skips_repeated_ones(spark, tmp_path):
    store, day = str(tmp_path / "store"), dt.date(2026, 1, 1)
    batch = lambda month, values: spark.createDataFrame([(day.replace(month=month), float(v)) for v in values], "day date, x double")
    add_batches(batch(1, [1, 2, 3]), store, F.col("day"), ["x"])
    for _ in range(2):
        rows = add_batches(batch(2, [10]), store, F.col("day"), ["x"]).orderBy("batch").collect()
        assert [(r.new_rows, r.rows, r.mean) for r in rows] == [(3, 3, 2.0), (1, 4, 4.0)] and rows[1].stddev == pytest.approx(math.sqrt(50 / 3))
    with pytest.raises(ValueError, match="x"):
        add_batches(batch(3, [math.inf]), store, F.col("day"), ["x"])
    assert add_batches(batch(2, [10]), store, F.col("day"), ["x"]).count() == 2


def test_series_of_every_span_are_estimated_closely(spark, sf001):
    days = defaultdict(set)
    for r in spark.read.parquet(f"{sf001}/metric_samples.parquet").select("ts", F.struct("metric", "namespace", "pod", "container", F.array_sort(F.map_entries("labels"))).cast("string").alias("s")).distinct().collect():
        days[r.ts.date()].add(r.s)
    found = monitoring.approx_series_per_day_span(spark, sf001).collect()
    assert len(found) == len(days) * (len(days) + 1) // 2
    for r in found:
        exact = len(set().union(*(s for d, s in days.items() if r.first_day <= d <= r.last_day)))
        assert abs(r.series_estimate - exact) <= 0.05 * exact


def test_records_over_many_lines_equal_the_csv_module(spark, monkeypatch):
    monkeypatch.setattr(export_csv, "LINE_BLOCK", 7)  # records run on over several blocks
    rng, bits = random.Random(8), ["a", " ", ",", '"', "\n", "\r", "é", "''", "\\", "0"]
    text = lambda: "".join(rng.choices(bits, k=rng.choice([0, 1, 5, 60])))
    rows = [[str(k), text(), text()] for k in range(200)]
    file = io.StringIO()
    csv.writer(file, lineterminator="\n").writerows(rows)
    lines = list(enumerate(file.getvalue().split("\n")[:-1], 1))
    rng.shuffle(lines)
    df = spark.createDataFrame([("f", n, line) for n, line in lines], "file_name string, line_no long, line string")
    found = export_csv.multiline_records(df, ["id", "a", "b"]).orderBy("first_line").collect()
    assert [[r.id, r.a or "", r.b or ""] for r in found] == rows
    assert [r.first_line for r in found][1:] == [r.first_line + r.lines for r in found][:-1]
