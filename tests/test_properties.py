"""Jobs without one exact answer, checked by the properties their results must have."""

from __future__ import annotations

import csv
import math
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from larder.plans import exports, monitoring, pods, products, stages, storage
from larder.plans import segmentation as seg
from larder.session import fresh_path
from tests.oracle import duck

SERIES_SQL = """metric || '{' || array_to_string(list_transform(list_sort(list_concat(
  [{'key': 'namespace', 'value': namespace}, {'key': 'pod', 'value': pod}, {'key': 'container', 'value': container}],
  list_filter(map_entries(labels), lambda e: e.value <> '' AND e.key NOT IN ('namespace', 'pod', 'container')))),
  lambda e: e.key || '="' || e.value || '"'), ',') || '}'"""


def _nearer_elsewhere(features: np.ndarray, labels: np.ndarray) -> float:
    """Share of rows strictly nearer another label's mean than their own label's mean."""
    means = {k: features[labels == k].mean(axis=0) for k in np.unique(labels)}
    keys = sorted(means)
    d = np.stack([((features - means[k]) ** 2).sum(axis=1) for k in keys], axis=1)
    own = d[np.arange(len(labels)), [keys.index(k) for k in labels]]
    return float((d.min(axis=1) < own - 1e-12).mean())


def test_cluster_product_features_is_converged(spark, sf001):
    labels = products.cluster_product_features(spark, sf001).toPandas()
    feats = products.build_product_features(spark, sf001).toPandas()
    joined = feats.merge(labels, on="id")
    assert len(labels) == len(feats) == len(joined) == labels.id.nunique()
    assert set(labels.prediction) <= set(range(5))
    x = np.stack(joined.features.to_numpy())
    assert _nearer_elsewhere(x, joined.prediction.to_numpy()) <= 0.005


def test_cluster_reports_a_silhouette_in_range(spark, sf001):
    feats = seg.build_features(spark.read.parquet(os.path.join(sf001, "product_facts.parquet")))
    result = seg.cluster(feats.table())
    assert -1.0 <= result.silhouette <= 1.0
    assert result.rows == feats.table().count()


def _parsed_export_rows(tables_dir: str) -> list[list[str]]:
    df = pd.read_parquet(os.path.join(tables_dir, "product_export_lines.parquet")).sort_values(["file_name", "line_no"])
    out = []
    for _, g in df.groupby("file_name"):
        lines = [ln[1:] if ln.startswith("\ufeff") else ln for ln in g.line]
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in lines]
        header = lines[0]
        for ln in lines:
            if ln == "" or ln == header:
                continue
            out.append(next(csv.reader([ln])))
    return out


def test_segment_end_to_end_keeps_every_complete_line(spark, sf001):
    result = exports.segment_products_end_to_end(spark, sf001).toPandas()
    rows = _parsed_export_rows(sf001)
    complete = [r for r in rows if len(r) == 10 and all(v != "" and v != "NaN" for v in r)]
    assert len(result) == len(complete) == result.id.nunique()
    assert set(result.prediction) <= set(range(5))


def test_segment_stages_run_alone_and_replace_their_tables(spark, sf001):
    root = fresh_path(spark, "stages")
    lines = os.path.join(sf001, "product_export_lines.parquet")
    stages.run_stage(spark, "ingest", lines, f"{root}/raw")
    stages.run_stage(spark, "features", f"{root}/raw", f"{root}/features")
    stages.run_stage(spark, "features", f"{root}/raw", f"{root}/features")
    raw = spark.read.parquet(f"{root}/raw")
    feats = spark.read.parquet(f"{root}/features")
    assert feats.count() == seg.drop_incomplete(raw).count()
    stages.run_stage(spark, "lowest_ids", f"{root}/features", f"{root}/predictions")
    with pytest.raises(ValueError):
        stages.run_stage(spark, "publish", f"{root}/predictions", f"{root}/predictions")
    stages.run_stage(spark, "publish", f"{root}/predictions", f"{root}/clustered")
    assert spark.read.parquet(f"{root}/clustered").count() == feats.count()


def test_resumed_run_matches_an_uninterrupted_one(spark, sf001):
    products_df = spark.read.parquet(os.path.join(sf001, "product_facts.parquet"))
    whole = stages.resumable_segmentation(spark, products_df, fresh_path(spark, "whole"))
    root = fresh_path(spark, "stopped")
    runner = stages.StageRunner(spark, root)

    def stop(_):
        raise RuntimeError("stopped")

    runner.run("features", stages.features_stage(seg.NUTRIENTS), products_df)
    with pytest.raises(RuntimeError):
        runner.run("lowest_ids", stop, runner.finished("features"))
    assert runner.finished("lowest_ids") is None
    features_table = runner.finished("features")
    resumed = stages.resumable_segmentation(spark, products_df, root)
    assert runner.finished("features") == features_table
    a = spark.read.parquet(whole).orderBy("id").collect()
    b = spark.read.parquet(resumed).orderBy("id").collect()
    assert a == b and len({r.id for r in b}) == len(b)


def test_surrogate_ids_are_unique_and_stable(spark, sf001):
    ids = exports.add_surrogate_ids(spark, sf001)
    first = ids.orderBy("file_name", "line_no").collect()
    again = ids.orderBy("file_name", "line_no").collect()
    assert first == again
    assert len({r.id for r in first}) == len(first) == spark.read.parquet(
        os.path.join(sf001, "product_export_lines.parquet")).count()
    assert all(r.id is not None for r in first)


def test_distribute_by_id_puts_each_id_in_one_part(spark, sf001):
    parts = storage.distribute_by_id(spark, sf001)
    per_id = parts.groupBy("id").agg(F.countDistinct("part").alias("n"), F.min("part").alias("p")).collect()
    assert all(r.n == 1 and 0 <= r.p < 16 for r in per_id)
    assert len(per_id) == spark.read.parquet(os.path.join(sf001, "product_facts.parquet")).count()


def test_approx_distinct_codes_within_two_percent(spark, sf001):
    got = products.approx_distinct_codes(spark, sf001).first()
    _, exact = duck(sf001, "SELECT count(DISTINCT code), count(DISTINCT brands) FROM product_facts")
    codes, brands = exact[0]
    assert abs(got.codes - codes) <= 0.02 * codes
    assert abs(got.brands - brands) <= 0.02 * brands


def test_approx_series_cardinality_within_five_percent(spark, sf001):
    got = {(r.metric, r.namespace): r.series_estimate
           for r in monitoring.approx_series_cardinality(spark, sf001).collect()}
    _, exact = duck(sf001, f"SELECT metric, namespace, count(DISTINCT {SERIES_SQL}) FROM metric_samples GROUP BY ALL")
    assert len(got) == len(exact)
    for metric, ns, n in exact:
        assert abs(got[(metric, ns)] - n) <= 0.05 * n


def _rank_ok(values: np.ndarray, value: float, q: float, tolerance: float) -> bool:
    v = np.sort(values)
    ranks = np.nonzero(v == value)[0] + 1
    return ranks.size > 0 and np.min(np.abs(ranks - math.ceil(q * len(v)))) <= tolerance * len(v)


def test_approx_nutrient_quantiles_within_rank_error(spark, sf001):
    got = products.approx_nutrient_quantiles(spark, sf001).collect()
    kept = products.skip_invalid_feature_rows(spark, sf001).toPandas()
    assert len(got) == 12
    for r in got:
        assert _rank_ok(kept[r.feature].to_numpy(), r.value, r.q, 0.001)


def test_approx_memory_quantiles_within_rank_error(spark, sf001):
    got = pods.approx_memory_quantiles_per_step(spark, sf001).collect()
    peaks = monitoring.peak_memory(spark, sf001).toPandas()
    runs = spark.read.parquet(os.path.join(sf001, "pod_runs.parquet")).where("kind = 'workflow-step'").toPandas()
    joined = runs.merge(peaks, on=["namespace", "pod"])
    assert {(r.step, r.q) for r in got} == {(s, q) for s in joined.step.unique() for q in (0.5, 0.95, 0.99)}
    for r in got:
        assert _rank_ok(joined.loc[joined.step == r.step, "peak_bytes"].to_numpy(), r.value, r.q, 0.01)


def test_export_quality_report_matches_a_line_by_line_count(spark, sf001):
    got = {r.file_name: r.asDict() for r in exports.export_line_quality_report(spark, sf001).collect()}
    df = pd.read_parquet(os.path.join(sf001, "product_export_lines.parquet")).sort_values(["file_name", "line_no"])
    for name, g in df.groupby("file_name"):
        raw = list(g.line)
        clean = [ln[1:] if ln.startswith("\ufeff") else ln for ln in raw]
        clean = [ln[:-1] if ln.endswith("\r") else ln for ln in clean]
        header = clean[0]
        width = len(next(csv.reader([header])))
        fields = [len(next(csv.reader([ln]))) if ln else 1 for ln in clean]
        record = [c != header and c != "" and f == width for c, f in zip(clean, fields)]
        want = {
            "lines": len(raw), "header_lines": sum(c == header for c in clean),
            "blank_lines": sum(c == "" for c in clean), "records": sum(record),
            "malformed": sum(c != header and c != "" and f != width for c, f in zip(clean, fields)),
            "duplicates": sum(record[i] and i > 0 and clean[i] == clean[i - 1] for i in range(len(clean))),
            "has_bom": raw[0].startswith("\ufeff"), "crlf_lines": sum(ln.endswith("\r") for ln in raw),
        }
        assert {k: got[name][k] for k in want} == want


def _python_type(values: list[str]) -> str:
    def fits(v: str, t: str) -> bool:
        if t in ("INT", "BIGINT"):
            if not re.fullmatch(r"[+-]?[0-9]+", v):
                return False
            n = int(v)
            return -(2 ** 31) <= n < 2 ** 31 if t == "INT" else -(2 ** 63) <= n < 2 ** 63
        if t == "DOUBLE":
            return bool(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v)) or v in (
                "NaN", "Infinity", "+Infinity", "-Infinity")
        if t == "BOOLEAN":
            return v.lower() in ("true", "false")
        return False
    present = [v for v in values if v != ""]
    if not present:
        return "STRING"
    for t in ("INT", "BIGINT", "DOUBLE", "BOOLEAN"):
        if all(fits(v, t) for v in present):
            return t
    return "STRING"


def test_infer_export_schema_matches_a_python_inference(spark, sf001):
    got = exports.infer_export_schema(spark, sf001).orderBy("position").collect()
    rows = _parsed_export_rows(sf001)
    df = pd.read_parquet(os.path.join(sf001, "product_export_lines.parquet")).sort_values(["file_name", "line_no"])
    first = df.iloc[0].line.lstrip("\ufeff").rstrip("\r")
    names = next(csv.reader([first]))
    assert [r.column_name for r in got] == names
    for i, r in enumerate(got):
        column = [row[i] if i < len(row) else "" for row in rows]
        assert r.inferred_type == _python_type(column), r.column_name


def test_memory_request_fit_counts_and_quantile(spark, sf001):
    got = {r.step: r for r in pods.memory_request_fit(spark, sf001).collect()}
    peaks = monitoring.peak_memory(spark, sf001).toPandas()
    runs = spark.read.parquet(os.path.join(sf001, "pod_runs.parquet")).where("kind = 'workflow-step'").toPandas()
    joined = runs.merge(peaks, on=["namespace", "pod"])
    assert set(got) == set(joined.step)
    for step, g in joined.groupby("step"):
        r = got[step]
        assert r.pods == len(g)
        assert r.request_bytes == g.memory_request_bytes.max()
        assert r.pods_over_request == int((g.peak_bytes > g.memory_request_bytes).sum())
        assert _rank_ok(g.peak_bytes.to_numpy(), r.quantile_peak_bytes, 0.95, 0.001)


def test_ingest_product_export_types_every_data_line(spark, sf001):
    raw = exports.ingest_product_export(spark, sf001)
    schema = exports.infer_export_schema(spark, sf001).orderBy("position").collect()
    assert raw.columns == [r.column_name for r in schema] + ["id"]
    spark_types = {"INT": "int", "BIGINT": "bigint", "DOUBLE": "double", "BOOLEAN": "boolean",
                   "TIMESTAMP": "timestamp", "STRING": "string"}
    assert [t for _, t in raw.dtypes[:-1]] == [spark_types[r.inferred_type] for r in schema]
    assert raw.count() == len(_parsed_export_rows(sf001))
    assert raw.select("id").distinct().count() == raw.count()


def test_feature_build_fails_without_writing_on_infinite_features(spark, tmp_path):
    # Made-up products: one complete row has an infinite energy value.
    rows = [(1, 100.0, 5.0, 1.0), (2, float("inf"), 4.0, 2.0), (3, 50.0, 3.0, 3.0)]
    raw = spark.createDataFrame(rows, "id BIGINT, energy_kcal_100g DOUBLE, proteins_100g DOUBLE, fat_100g DOUBLE")
    target = str(tmp_path / "features")
    with pytest.raises(ValueError):
        seg.write_features(seg.build_features(raw), target)
    assert not os.path.exists(target)
    with pytest.raises(ValueError):
        seg.build_features(raw.where("id < 0"))


def test_retention_rerun_drops_nothing_more(spark, sf001):
    from larder.functions.timegrid import DAY_US, to_micros
    from larder.operators import store

    database = "retention_" + fresh_path(spark, "r").rsplit("-", 1)[-1]
    store.ensure_database(spark, database, fresh_path(spark, "retention"))
    table = f"{database}.samples"
    store.ingest(spark.read.parquet(os.path.join(sf001, "metric_samples.parquet")), table, f"{database}.bad")
    as_of, period = to_micros("2026-02-23T00:00:00Z"), 14 * DAY_US
    first = store.drop_expired_days(spark, table, as_of, period)
    rows = spark.table(table).count()
    assert first and store.drop_expired_days(spark, table, as_of, period) == []
    assert spark.table(table).count() == rows
    cut = spark.table(table).groupBy("day").agg(F.max("ts").alias("last")).collect()
    assert all(r.last.timestamp() * 1_000_000 > as_of - period for r in cut)
