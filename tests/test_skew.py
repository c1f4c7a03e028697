"""Sample operators on a skewed table: one series holds half the rows, most of them repeats.

The rows are made up for the test.  Results are compared with a plain pandas
computation of the same definitions.
"""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from larder.functions.timegrid import SECOND_US, to_micros
from larder.operators import samples as S

BASE = to_micros("2026-01-01T00:00:00Z")
HOUR = 3600 * SECOND_US


def _rows():
    rows = []
    # A hot counter series over three hours (crossing bucket edges), every sample delivered
    # five times, one delivery with a larger value, and a reset every 50 samples.
    total = 0.0
    for i in range(1100):
        ts = BASE + i * 10 * SECOND_US + (i % 7) * 1000
        total = 1.0 if i % 50 == 0 else total + 2.5
        for copy in range(5):
            rows.append(("hot", ts, total + (0.5 if copy == 4 else 0.0)))
    # Many cold series with a handful of samples and gaps.
    for s in range(60):
        for i in range(0, 40, 3 + s % 4):
            rows.append((f"cold-{s}", BASE + i * 10 * SECOND_US + s * 1000, float(i * (s + 1))))
    rows.append(("cold-0", BASE + 2 * HOUR, None))
    rows.append(("cold-1", BASE + 3 * HOUR, float("nan")))
    return rows


def _samples(spark):
    df = spark.createDataFrame(_rows(), "pod STRING, ts_us BIGINT, value DOUBLE").repartition(7)
    return df.select(
        F.lit(S.CPU).alias("metric"), F.lit("ns").alias("namespace"), "pod", F.lit("main").alias("container"),
        F.create_map(F.lit("id"), F.col("pod")).alias("labels"), F.timestamp_micros("ts_us").alias("ts"), "value")


@pytest.fixture(scope="module")
def skewed(spark):
    return S.keyed(_samples(spark))


def _clean_pandas():
    df = pd.DataFrame(_rows(), columns=["pod", "ts_us", "value"]).dropna()
    df = df.groupby(["pod", "ts_us"], as_index=False)["value"].max().sort_values(["pod", "ts_us"])
    df["prev_ts"] = df.groupby("pod")["ts_us"].shift()
    df["prev_v"] = df.groupby("pod")["value"].shift()
    return df


def test_resets_on_skewed_input(skewed):
    got = {r.pod: (r.samples, r.resets) for r in S.reset_counts(skewed).collect()}
    df = _clean_pandas()
    want = {pod: (len(g), int((g.value < g.prev_v).sum())) for pod, g in df.groupby("pod")}
    assert got == want


def test_counter_total_on_skewed_input(skewed):
    got = {r.pod: r.total for r in S.counter_total(skewed, ["pod"]).collect()}
    df = _clean_pandas()
    inc = df.value.where(df.value < df.prev_v, df.value - df.prev_v).where(df.prev_v.notna(), 0.0)
    want = inc.groupby(df.pod).sum().to_dict()
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_rates_on_skewed_input(skewed):
    start, end = BASE, BASE + 4 * HOUR
    got = {(r.pod, r.t_us): r.rate for r in S.counter_rate(skewed, start, end).collect()}
    df = _clean_pandas()
    pairs = df[df.prev_ts.notna() & (df.ts_us - df.prev_ts <= 30 * SECOND_US)].copy()
    pairs["inc"] = pairs.value.where(pairs.value < pairs.prev_v, pairs.value - pairs.prev_v)
    pairs["secs"] = (pairs.ts_us - pairs.prev_ts) / SECOND_US
    want = {}
    for _, p in pairs.iterrows():
        first = -(-int(p.ts_us) // (10 * SECOND_US)) * 10 * SECOND_US
        for t in (first, first + 10 * SECOND_US, first + 20 * SECOND_US):
            if t < p.ts_us + 30 * SECOND_US and start < t <= end:
                inc, secs = want.get((p.pod, t), (0.0, 0.0))
                want[(p.pod, t)] = (inc + p.inc, secs + p.secs)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k][0] / want[k][1], rel_tol=1e-9) for k in want)


def test_gaps_on_skewed_input(spark):
    every_row = S.keyed(_samples(spark), valid_only=False)
    got = sorted((r.series, r.gap_start, r.missed) for r in S.scrape_gaps(every_row).collect())
    df = pd.DataFrame(_rows(), columns=["pod", "ts_us", "value"]).drop_duplicates(["pod", "ts_us"])
    df = df.sort_values(["pod", "ts_us"])
    df["prev"] = df.groupby("pod")["ts_us"].shift()
    gaps = df[df.ts_us - df.prev > 15 * SECOND_US]
    assert len(got) == len(gaps)
    missed = sorted(int(math.floor((t - p) / (10 * SECOND_US) + 0.5)) - 1 for t, p in zip(gaps.ts_us, gaps.prev))
    assert sorted(m for _, _, m in got) == missed
