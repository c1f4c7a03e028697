"""Operators on small hand-built tables, including odd rows (NULL, NaN, infinities, ties).

All rows here are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.functions.series import series_text
from larder.functions.timegrid import SECOND_US, to_micros
from larder.operators import clustering, relabel
from larder.operators import samples as S
from larder.operators.features import fit_scaler, standardize
from larder.operators.prepare import drop_incomplete, preview, with_row_id
from larder.operators.sequence import with_previous
from larder.plans.segmentation import publish
from larder.sources.tables import overwrite

ROWS = [(1, 1.0, "a"), (2, None, "a"), (3, float("nan"), "a"), (4, float("inf"), "a"),
        (5, 2.0, None), (6, 3.0, ""), (7, 4.0, "NaN")]


def test_drop_incomplete_checks_every_column(spark):
    df = spark.createDataFrame(ROWS, "id BIGINT, x DOUBLE, name STRING")
    assert sorted(r.id for r in drop_incomplete(df).collect()) == [1, 4, 6, 7]


def test_drop_incomplete_on_a_subset_ignores_other_columns(spark):
    df = spark.createDataFrame(ROWS, "id BIGINT, x DOUBLE, name STRING")
    assert sorted(r.id for r in drop_incomplete(df, ["x"]).collect()) == [1, 4, 5, 6, 7]


def test_scaler_uses_sample_deviation_and_zero_for_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a DOUBLE, b DOUBLE")
    stats = fit_scaler(df, ["a", "b"])
    z = [r.features for r in df.select(standardize(stats)).orderBy(F.col("features")[0]).collect()]
    assert z == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_scaler_single_row_gives_zeros(spark):
    df = spark.createDataFrame([(7.0,)], "a DOUBLE")
    stats = fit_scaler(df, ["a"])
    assert stats[0].stddev == 0.0
    assert df.select(standardize(stats)).first().features == [0.0]


def test_scaler_rejects_empty_input_and_infinities(spark):
    with pytest.raises(ValueError):
        fit_scaler(spark.createDataFrame([], "a DOUBLE"), ["a"])
    with pytest.raises(ValueError):
        fit_scaler(spark.createDataFrame([(1.0,), (float("inf"),)], "a DOUBLE"), ["a"])


def test_scaler_rejects_text_features(spark):
    from larder.operators.features import assemble

    with pytest.raises(TypeError):
        assemble(spark.createDataFrame([("1",)], "a STRING"), ["a"])


def _labelled(spark, rows):
    return spark.createDataFrame([([float(x)], p) for x, p in rows], "features ARRAY<DOUBLE>, prediction INT")


@pytest.mark.parametrize("rows,expected", [
    ([(0, 0), (1, 0), (10, 1), (11, 1)], 0.9899502512437189),
    ([(0, 0), (1, 0), (10, 1)], 0.6592181069958848),
    ([(1, 0), (1, 0), (1, 1), (1, 1)], 0.0),
])
def test_silhouette_worked_cases(spark, rows, expected):
    score, clusters = clustering.silhouette(_labelled(spark, rows), 1)
    assert clusters == 2
    assert math.isclose(score, expected, rel_tol=1e-12, abs_tol=1e-12)


def test_silhouette_of_one_cluster_is_null(spark):
    assert clustering.silhouette(_labelled(spark, [(0, 0), (1, 0)]), 1) == (None, 1)


def test_lloyd_keeps_a_centre_without_rows(spark):
    df = spark.createDataFrame([([0.0],), ([1.0],)], "features ARRAY<DOUBLE>")
    result = clustering.lloyd(df, [[0.0], [1.0], [100.0]], 2)
    assert result.centres == [[0.0], [1.0], [100.0]]
    assert result.trace[1].rows == [1, 1, 0]


def test_nearest_centre_ties_go_to_lower_index(spark):
    df = spark.createDataFrame([([0.0],)], "features ARRAY<DOUBLE>")
    out = clustering.assign(df, [[1.0], [-1.0]], distance="d").first()
    assert (out.prediction, out.d) == (0, 1.0)


def test_row_ids_are_unique_and_replace_an_existing_id(spark):
    df = spark.createDataFrame([(9, "x")] * 5, "id BIGINT, v STRING").repartition(3)
    ids = [r.id for r in with_row_id(df).collect()]
    assert len(set(ids)) == 5


def test_preview_is_the_lowest_keys(spark):
    df = spark.createDataFrame([(i,) for i in [5, 3, 9, 1, 7, 2]], "id BIGINT").repartition(3)
    assert [r.id for r in preview(df, 3).collect()] == [1, 2, 3]


def test_overwrite_and_publish_refuse_their_own_source(spark, tmp_path):
    target = str(tmp_path / "t")
    df = spark.createDataFrame([(1, 0)], "id BIGINT, prediction INT")
    overwrite(df, target)
    overwrite(df, target)
    assert spark.read.parquet(target).count() == 1
    with pytest.raises(ValueError):
        overwrite(spark.read.parquet(target), target)
    with pytest.raises(ValueError):
        publish(spark.read.parquet(target), target)


def test_series_text_sorts_keys_and_skips_empty_and_shadowed_labels(spark):
    df = spark.createDataFrame(
        [("m", "ns", "p", "c", {"z": "1", "a": "", "pod": "other", "b": "x y"})],
        "metric STRING, namespace STRING, pod STRING, container STRING, labels MAP<STRING,STRING>")
    text = df.select(series_text().alias("s")).first().s
    assert text == 'm{b="x y",container="c",namespace="ns",pod="p",z="1"}'


def _samples(spark, metric, points, series="s"):
    rows = [(metric, "ns", series, "main", {}, t * SECOND_US + to_micros("2026-01-01T00:00:00Z"), v)
            for t, v in points]
    return spark.createDataFrame(rows, "metric STRING, namespace STRING, pod STRING, container STRING, "
                                       "labels MAP<STRING,STRING>, ts_us BIGINT, value DOUBLE").select(
        "metric", "namespace", "pod", "container", "labels", F.timestamp_micros("ts_us").alias("ts"), "value")


BASE = to_micros("2026-01-01T00:00:00Z")


def _by_second(rows, col):
    return {(r.t_us - BASE) // SECOND_US: r[col] for r in rows}


def test_gauge_profile_takes_the_latest_sample_in_the_lookback(spark):
    keyed = S.keyed(_samples(spark, S.MEMORY, [(0, 5.0), (25, 7.0)]))
    out = S.gauge_profile(keyed, BASE - 10 * SECOND_US, BASE + 100 * SECOND_US).collect()
    assert _by_second(out, "value") == {0: 5.0, 10: 5.0, 20: 5.0, 30: 7.0, 40: 7.0, 50: 7.0}


def test_counter_rate_handles_resets_and_windows(spark):
    keyed = S.keyed(_samples(spark, S.CPU, [(0, 0.0), (10, 10.0), (20, 30.0), (30, 5.0)]))
    out = _by_second(S.counter_rate(keyed, BASE - 100 * SECOND_US, BASE + 100 * SECOND_US).collect(), "rate")
    assert out.keys() == {10, 20, 30, 40, 50}
    for t, want in {10: 1.0, 20: 1.5, 30: 35 / 30, 40: 1.25, 50: 0.5}.items():
        assert math.isclose(out[t], want, rel_tol=1e-12)


@pytest.mark.parametrize("points", [[(0, 1.0)], [(0, 1.0), (40, 5.0)]])
def test_counter_rate_without_a_pair_has_no_rows(spark, points):
    keyed = S.keyed(_samples(spark, S.CPU, points))
    assert S.counter_rate(keyed, BASE - 100 * SECOND_US, BASE + 100 * SECOND_US).count() == 0


def test_peak_rate_over_a_range(spark):
    keyed = S.keyed(_samples(spark, S.CPU, [(0, 0.0), (10, 10.0), (20, 30.0), (30, 5.0)]))
    rates = S.counter_rate(keyed, BASE, BASE + 30 * SECOND_US)
    assert rates.agg(F.max("rate")).first()[0] == 1.5


def test_scrape_gaps_round_missed_scrapes_half_up(spark):
    keyed = S.keyed(_samples(spark, S.MEMORY, [(0, 1.0), (10, 1.0), (35, None), (35, 2.0), (50, 1.0)]),
                    valid_only=False)
    gaps = [(int((r.gap_end.timestamp() - r.gap_start.timestamp())), r.missed)
            for r in S.scrape_gaps(keyed).collect()]
    assert gaps == [(25, 2)]


def test_retention_keeps_samples_after_the_cut(spark):
    as_of = to_micros("2026-02-23T00:00:00Z")
    day = 86_400 * SECOND_US
    rows = [(as_of - d * day,) for d in (13, 14, 15)]
    df = spark.createDataFrame(rows, "t BIGINT").select(F.timestamp_micros("t").alias("ts"))
    kept = [r.ts for r in S.retain(df, as_of, 14 * day).collect()]
    assert len(kept) == 1


def test_labelmap_copies_and_replaces(spark):
    df = spark.createDataFrame([({"node_zone": "a", "zone": "old"},)], "labels MAP<STRING,STRING>")
    out = relabel.apply_rules(df, [{"action": "labelmap", "regex": "node_(.+)"}]).first().labels
    assert out == {"node_zone": "a", "zone": "a"}


def test_replace_rule_needs_a_whole_match(spark):
    rule = {"source_labels": ["n"], "regex": "(.+)", "target_label": "path", "replacement": "/x/${1}/y"}
    df = spark.createDataFrame([({"n": "node-1"},), ({"n": ""},), ({},)], "labels MAP<STRING,STRING>")
    out = [r.labels.get("path") for r in relabel.apply_rules(df, [rule]).collect()]
    assert out == ["/x/node-1/y", None, None]


def test_previous_sample_crosses_bucket_boundaries(spark):
    hour = 3600 * SECOND_US
    times = [0, 10, hour - 1, hour + 5, 3 * hour + 2, 3 * hour + 7, 7 * hour]
    rows = [("a", t, float(i)) for i, t in enumerate(times)] + [("b", 5, 1.0), ("b", 2 * hour, 2.0)]
    df = spark.createDataFrame(rows, "series STRING, ts_us BIGINT, value DOUBLE")
    ours = {(r.series, r.ts_us): (r.prev_ts_us, r.prev_value) for r in with_previous(df, ["series"]).collect()}
    w = Window.partitionBy("series").orderBy("ts_us")
    plain = df.select("series", "ts_us", F.lag("ts_us").over(w).alias("p"), F.lag("value").over(w).alias("v"))
    assert ours == {(r.series, r.ts_us): (r.p, r.v) for r in plain.collect()}


def test_csv_ingest_infers_types_and_adds_ids(spark, tmp_path):
    # Made-up export file: leading zeros, an "n/a", an empty field and a quoted comma.
    src = tmp_path / "export.csv"
    src.write_text('code,name,energy-kcal_100g,sugars_100g\n0012,"Oat, Bar",350,n/a\n0013,Milk,,4.5\n')
    from larder.plans.stages import ingest_csv

    target = str(tmp_path / "raw")
    assert ingest_csv(spark, str(src), target) == 2
    raw = spark.read.parquet(target)
    types = dict(raw.dtypes)
    assert types["code"] == "int" and types["sugars_100g"] == "string" and types["id"] == "bigint"
    rows = sorted(raw.collect(), key=lambda r: r.code)
    assert [r.code for r in rows] == [12, 13]
    assert rows[0].name == "Oat, Bar" and rows[1]["energy-kcal_100g"] is None
    assert len({r.id for r in rows}) == 2


@pytest.mark.parametrize("line,fields", [
    ("a,b,c", 3), ('abc"def,ghi', 2), ('"a,b",c', 2), ('"a""b",c', 2), ('"ab"cd,e', 2),
    ('"unterminated,x', 1), ("", 1), (",", 2), ('x,"",y', 3),
])
def test_field_count_follows_rfc_4180_quoting(spark, line, fields):
    from larder.sources.export_csv import field_count

    df = spark.createDataFrame([(line,)], "line STRING")
    assert df.select(field_count(F.col("line")).alias("n")).first().n == fields


def test_export_lines_are_cleaned_of_bom_and_one_carriage_return(spark):
    from larder.sources.export_csv import cleaned

    df = spark.createDataFrame([("\ufeffa,b\r",), ("a,b\r\r",), ("\ufeff\ufeffx",)], "line STRING")
    assert [r.c for r in df.select(cleaned("line").alias("c")).collect()] == ["a,b", "a,b\r", "\ufeffx"]


def test_lloyd_step_equals_a_plain_assignment(spark):
    import random

    rng = random.Random(7)
    rows = [[rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1)] for _ in range(2000)] + [[0.5, 0.5, 0.5]] * 20
    df = spark.createDataFrame([(r,) for r in rows], "features ARRAY<DOUBLE>")
    data = df.select(*[F.col("features")[i].alias(f"x{i}") for i in range(3)])
    centres = [[0.0, 0.0, 0.0], [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [1.0, 1.0, 1.0], [0.5, 0.5, 0.5]]
    own = {}
    for r in rows:
        own.setdefault(min(range(5), key=lambda j: (math.dist(r, centres[j]), j)), []).append(r)
    found = clustering._cluster_sums(data, centres, 3)
    assert found.keys() == own.keys()
    for j, members in own.items():
        assert found[j]["n"] == len(members)
        assert all(math.isclose(a, sum(c) / len(members), rel_tol=1e-9, abs_tol=1e-9) for a, c in zip(found[j]["mean"], zip(*members)))


def test_legend_template_fills_labels(spark):
    from larder.functions.series import legend

    df = spark.createDataFrame([("db-0", "main"), ("web-1", None)], "pod STRING, container STRING")
    out = [r.l for r in df.select(legend("{{pod}} ({{ container }})").alias("l")).collect()]
    assert out == ["db-0 (main)", "web-1 ()"]


def test_label_values_from_columns_and_label_map(spark):
    rows = [("m", "a", {"zone": "z1"}), ("m", "a", {"zone": "z2"}), ("m", "b", {}), ("x", "c", {"zone": "z1"})]
    df = spark.createDataFrame(rows, "metric STRING, namespace STRING, labels MAP<STRING,STRING>")
    assert sorted(r.namespace for r in S.label_values(df, "namespace", metric="m").collect()) == ["a", "b"]
    assert sorted(r.zone for r in S.label_values(df, "zone", namespace="a").collect()) == ["z1", "z2"]


def test_export_parsing_across_files(spark):
    from larder.sources import export_csv

    # Made-up export files: one with a byte order mark and CRLF endings, a repeated header,
    # a blank line, a truncated line, a quoted comma and a line repeated right after itself.
    a = ["\ufeffcode,name,kcal\r", "0012,\"Oat, Bar\",350\r", "0012,\"Oat, Bar\",350\r", "\r",
         "code,name,kcal\r", "0013,Milk\r", "0014,Tea,1.5e1\r"]
    b = ["code,name,kcal", "0015,Rye,200", "", "0016,\"Say \"\"hi\"\"\",n/a"]
    rows = [("a.csv", i + 1, line) for i, line in enumerate(a)] + [("b.csv", i + 1, line) for i, line in enumerate(b)]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")
    report = {r.file_name: r.asDict() for r in export_csv.quality_report(lines).collect()}
    assert {k: report["a.csv"][k] for k in ("lines", "header_lines", "blank_lines", "records", "malformed",
                                            "duplicates", "has_bom", "crlf_lines")} == {
        "lines": 7, "header_lines": 2, "blank_lines": 1, "records": 3, "malformed": 1, "duplicates": 1,
        "has_bom": True, "crlf_lines": 7}
    assert (report["b.csv"]["records"], report["b.csv"]["blank_lines"], report["b.csv"]["has_bom"]) == (2, 1, False)
    schema = export_csv.infer_schema(lines)
    assert schema.names == ["code", "name", "kcal"]
    assert schema.types == ["INT", "STRING", "STRING"]
    typed = sorted(export_csv.typed_records(lines, schema).collect(), key=lambda r: r.code)
    assert [r.code for r in typed] == [12, 12, 13, 14, 15, 16]
    assert typed[0].name == "Oat, Bar" and typed[2].kcal is None and typed[5].name == 'Say "hi"'


def test_previous_sample_matches_lag_on_random_series(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    hour = 3600 * SECOND_US
    series = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 6 * hour)), min_size=1,
                      max_size=40, unique=True)

    @settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(series)
    def check(rows):
        df = spark.createDataFrame([(s, t, float(t)) for s, t in rows], "series STRING, ts_us BIGINT, value DOUBLE")
        ours = {(r.series, r.ts_us): r.prev_ts_us for r in with_previous(df, ["series"]).collect()}
        want = {}
        for s in {s for s, _ in rows}:
            times = sorted(t for x, t in rows if x == s)
            want.update({(s, t): (times[i - 1] if i else None) for i, t in enumerate(times)})
        assert ours == want

    check()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_series_key_and_text_identify_the_same_series(spark, which, request):
    import os

    from larder.functions.series import render_series, series_key

    folder = request.getfixturevalue(which)
    df = spark.read.parquet(os.path.join(folder, "metric_samples.parquet"))
    pairs = df.select(series_key().alias("k")).distinct().select("k", render_series(F.col("k")).alias("t"))
    counts = pairs.agg(F.count(F.lit(1)).alias("keys"), F.count_distinct("t").alias("texts")).first()
    assert counts.keys == counts.texts


def test_grid_profiles_match_brute_force(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    step, window = 10 * SECOND_US, 30 * SECOND_US
    # Times on a 2.5 s lattice so that samples fall exactly on grid times and window edges.
    points = st.lists(st.tuples(st.integers(0, 48).map(lambda i: i * 2_500_000), st.integers(0, 9).map(float)),
                      min_size=1, max_size=25)

    @settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(points)
    def check(raw):
        rows = [(S.CPU, "ns", "s", "main", {}, BASE + t, v) for t, v in raw]
        df = spark.createDataFrame(rows, "metric STRING, namespace STRING, pod STRING, container STRING, "
                                         "labels MAP<STRING,STRING>, ts_us BIGINT, value DOUBLE")
        keyed = S.keyed(df.select("metric", "namespace", "pod", "container", "labels",
                                  F.timestamp_micros("ts_us").alias("ts"), "value"))
        start, end = BASE - 50 * SECOND_US, BASE + 200 * SECOND_US
        grid = range(start + step, end + 1, step)
        best = {}
        for t, v in raw:
            best[t] = max(v, best.get(t, v))
        times = sorted(best)
        gauge = {}
        for g in grid:
            seen = [t for t in times if g - window < BASE + t <= g]
            if seen:
                gauge[g] = best[seen[-1]]
        got = {r.t_us: r.value for r in S.gauge_profile(keyed, start, end, step, window).collect()}
        assert got == gauge
        pairs = [(b, best[b] if best[b] < best[a] else best[b] - best[a], (b - a) / SECOND_US)
                 for a, b in zip(times, times[1:]) if b - a <= window]
        rate = {}
        for g in grid:
            counted = [(inc, secs) for b, inc, secs in pairs if g - window < BASE + b <= g]
            if counted:
                rate[g] = sum(i for i, _ in counted) / sum(s for _, s in counted)
        got = {r.t_us: r.rate for r in S.counter_rate(keyed, start, end, step, window).collect()}
        assert got.keys() == rate.keys()
        assert all(math.isclose(got[g], rate[g], rel_tol=1e-9, abs_tol=1e-12) for g in rate)

    check()


def test_node_target_relabelling_matches_a_direct_application(spark):
    import re as regex

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    keys = st.sampled_from(["__meta_kubernetes_node_label_zone", "__meta_kubernetes_node_label_pool", "zone",
                            "pool", "__meta_kubernetes_node_name", "__address__", "__metrics_path__", "job"])
    values = st.sampled_from(["", "a", "node-1", "B "])
    maps = st.lists(st.dictionaries(keys, values, max_size=6), min_size=1, max_size=5)

    def direct(labels):
        out = dict(labels)
        for k, v in labels.items():
            m = regex.fullmatch(r"__meta_kubernetes_node_label_(.+)", k)
            if m:
                out[m.group(1)] = v
        out["__address__"] = "kubernetes.default.svc:443"
        name = labels.get("__meta_kubernetes_node_name", "")
        if regex.fullmatch(r"(.+)", name):
            out["__metrics_path__"] = f"/api/v1/nodes/{name}/proxy/metrics/cadvisor"
        return out

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(maps)
    def check(rows):
        df = spark.createDataFrame([(i, m) for i, m in enumerate(rows)], "i INT, labels MAP<STRING,STRING>")
        got = {r.i: r.labels for r in relabel.apply_rules(df, relabel.NODE_TARGET_RULES).collect()}
        assert got == {i: direct(m) for i, m in enumerate(rows)}

    check()
