"""Segment centres that follow a stream of products, against a plain loop over the same rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from larder.operators.features import NUTRIENTS, fit_scaler
from larder.session import fresh_path
from larder.streaming import products as streams

SCHEMA = "id BIGINT, created_t TIMESTAMP, " + ", ".join(f"{c} DOUBLE" for c in NUTRIENTS)
START = [[0.0, 0.0, 0.0], [1.0, 1.0, 1.0], [50.0, 50.0, 50.0]]  # the last one never gets a row


def plain_loop(rows, stats):
    """Move the centres year by year, one row at a time."""
    state, found = [(0.0, c) for c in START], []
    for year in sorted({r[1].year for r in rows}):
        points = [[(x - s.mean) / s.stddev for x, s in zip(r[2:], stats)] for r in rows if r[1].year == year and None not in r]
        if not points:
            continue
        groups = [[] for _ in state]
        for p in points:
            groups[min(range(len(state)), key=lambda k: sum((a - b) ** 2 for a, b in zip(p, state[k][1])))].append(p)
        for k, group in enumerate(groups):
            weight, centre = 0.5 * state[k][0], state[k][1]
            if group:
                centre = [(weight * c + sum(xs)) / (weight + len(group)) for c, xs in zip(centre, zip(*group))]
            state[k] = (weight + len(group), centre)
            found.append((year, k, len(group), *state[k]))
    return found


def test_centres_follow_each_year_and_survive_repeated_delivery(spark):
    rng = random.Random(5)
    rows = [(k, dt.datetime(2020 + k % 3, 6, 1), *(rng.gauss(k % 2 * 9, 2) for _ in NUTRIENTS)) for k in range(200)]
    rows += [(900, dt.datetime(2021, 6, 1), None, 1.0, 1.0), (901, dt.datetime(2019, 6, 1), None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    stats = fit_scaler(df.na.drop(), NUTRIENTS)
    landing, out, checkpoint = (fresh_path(spark, name) for name in ("landing", "centres", "ck"))
    want = plain_loop(rows, stats)

    def run(year, checkpoint):
        df.where(f"year(created_t) = {year}").write.mode("append").parquet(landing)
        streams.adapt_centres(streams.product_source(spark, landing, df.schema), stats, START, out, checkpoint).awaitTermination()

    def check():
        got = [tuple(r) for r in streams.centres_by_year(spark, out).orderBy("year", "cluster").collect()]
        assert [r[:4] for r in got] == [r[:4] for r in want]
        assert [x for r in got for x in r[4]] == pytest.approx([x for r in want for x in r[4]])

    for year in (2019, 2020, 2021, 2022):
        run(year, checkpoint)
    check()
    # A lost checkpoint delivers every year again.
    streams.adapt_centres(streams.product_source(spark, landing, df.schema), stats, START, out, fresh_path(spark, "ck")).awaitTermination()
    check()
