"""Load and overlaps of runs against comparing every pair, and long windows against every sample in them."""

from __future__ import annotations

import random

from larder.operators import windows


def test_loads_and_overlaps_equal_all_pairs(spark):
    rng = random.Random(6)
    runs = []
    for k in range(120):
        start = rng.randrange(0, 200)
        length = rng.choice([0, 0, 1, 5, 30, 150])  # some last no time, some meet exactly
        runs.append((k, rng.choice("ab"), start, start + length))
    profile = [(p, t, rng.choice([None, float(rng.randrange(100))])) for p in "ab" for t in range(0, 250, 3)]
    df = spark.createDataFrame(runs, "id long, place string, start_us long, end_us long")
    rows = spark.createDataFrame(profile, "place string, t_us long, use double")
    others = {r.id: r.others for r in windows.overlapping(df, "id", "place", bucket_us=20).collect()}
    assert others == {k: sum(j != k and q == p and c < b and a < d for j, q, c, d in runs) for k, p, a, b in runs}
    for r in windows.load_during(df, rows, "id", "place", "use", bucket_us=7).collect():
        own = [v for p, t, v in profile if p == r.place and r.start_us < t <= r.end_us and v is not None]
        assert (r.rows, r.peak) == (len(own), max(own, default=None))
        assert (r.mean is None) if not own else abs(r.mean - sum(own) / len(own)) < 1e-9


def test_rolling_peaks_equal_every_window(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", None]), rng.randrange(1, 900), rng.choice([None, rng.random()]), rng.random()) for _ in range(60)]
    found = windows.rolling_peaks(spark.createDataFrame(rows, "node string, t_us long, m double, c double"), ["node"], ["m", "c"], window_us=120, step_us=10)
    expected = {}
    for node in ("a", None):
        for t in range(0, 1100, 10):
            own = [(m, c) for n, at, m, c in rows if n == node and t - 120 < at <= t]
            if own:
                expected[node, t] = tuple(max((v[i] for v in own if v[i] is not None), default=None) for i in (0, 1))
    assert {(r.node, r.t_us): (r.m, r.c) for r in found.collect()} == expected
