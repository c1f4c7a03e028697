"""How much the sample jobs hold and move, besides their results."""

from __future__ import annotations

import contextlib
import io

from larder.functions.series import series_id, series_key
from larder.functions.timegrid import SECOND_US, to_micros
from larder.operators import samples as S

START = to_micros("2026-02-02T00:00:00Z")


def made_up_samples(spark, metric, count):
    """One made-up series with a sample every 10 s."""
    return spark.range(count).selectExpr(
        f"'{metric}' metric", "'n' namespace", "'p' pod", "'main' container", "map('instance', 'i') labels",
        f"timestamp_micros({START + SECOND_US} + id * {10 * SECOND_US}) ts", "double(id) value",
        f"timestamp_micros({START + 2 * SECOND_US} + id * {10 * SECOND_US}) received_at")


def test_grid_times_of_a_profile_are_not_shuffled(spark):
    rows = S.keyed(made_up_samples(spark, S.MEMORY, 800))
    profile = S.gauge_profile(rows, START, START + 8100 * SECOND_US)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        profile.explain()
    assert plan.getvalue().index("Generate") < plan.getvalue().index("Exchange")
    found = {(r.t_us - START) // SECOND_US: r.value for r in profile.collect()}
    assert found == {10 * k: float(min(k - 1, 799)) for k in range(1, 803)}


def plan_of(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain(mode=mode)
    return plan.getvalue()


def grouped_by_labels(plan):
    """Whether rows of single samples are shuffled with all labels of their series."""
    return any("series" in line for line in plan.splitlines() if "hashpartitioning" in line and "_bucket" in line)


def test_gap_report_holds_no_labels_per_sample(spark):
    samples = made_up_samples(spark, S.MEMORY, 800).where("value not between 300 and 303")
    gaps = S.scrape_gaps(S.keyed(samples.union(samples), valid_only=False))
    plan = plan_of(gaps)
    assert not grouped_by_labels(plan) and "SortAggregate" not in plan
    assert [(r.series.pod, r.missed) for r in gaps.collect()] == [("p", 4)]


def test_series_with_missing_labels_stay_apart(spark):
    rows = [("m", a, b, "c", labels) for a, b in (("x", None), (None, "x"), (None, None)) for labels in (None, {}, {"k": "x"})]
    series = spark.createDataFrame(rows, "metric STRING, namespace STRING, pod STRING, container STRING, labels MAP<STRING,STRING>")
    assert series.select(series_id(series_key())).distinct().count() == len(rows)


def test_daily_usage_holds_no_labels_per_sample(spark):
    cpu, memory = (made_up_samples(spark, metric, 361) for metric in (S.CPU, S.MEMORY))
    usage = S.daily_usage(S.keyed(cpu.union(memory).union(cpu)))
    plan = plan_of(usage)
    assert not grouped_by_labels(plan) and "SortAggregate" not in plan
    (day,) = usage.collect()
    assert (day.pods, day.cpu_hours) == (1, 0.1)
    assert abs(day.memory_gib_hours * 2**30 * 3600 - 10 * sum(range(360))) < 1e-6
