"""Comparing segment counts, and refitting segments without renumbering them."""

from __future__ import annotations

from itertools import permutations

import pytest

from larder.operators import clustering
from larder.plans import products
from larder.plans import segmentation as seg


def test_side_by_side_runs_equal_single_runs(spark):
    rows = [(i, [float((i * 7) % 11), float((i * i) % 13)]) for i in range(60)]
    df = spark.createDataFrame(rows, "id BIGINT, features ARRAY<DOUBLE>")
    starts = [[f for _, f in rows[:k]] for k in (2, 3, 5)]
    for start, (centres, sums) in zip(starts, clustering.lloyd_runs(df, starts, 6)):
        alone = clustering.lloyd(df, start, 6).centres
        assert centres == [pytest.approx(c) for c in alone]
        labelled = clustering.assign(df, alone, distance="distance").collect()
        assert sums.cost.sum() == pytest.approx(sum(r.distance for r in labelled))
        assert sums.rows.tolist() == [sum(r.prediction == j for r in labelled) for j in range(len(start))]


def test_segment_counts(spark, sf0001):
    found = products.choose_segment_count(spark, sf0001).collect()
    assert [r.k for r in found] == list(range(2, 11))
    assert sum(r.best for r in found) == 1
    assert next(r for r in found if r.best).silhouette >= max(r.silhouette for r in found) - 1e-6


def test_no_renaming_keeps_more_labels(spark, sf0001):
    found = products.refit_segments_keep_labels(spark, sf0001).collect()
    kept = sum(r.published == r.prediction for r in found)
    assert kept == max(sum(r.published == new[r.prediction] for r in found) for new in permutations(range(5)))


def test_rows_without_a_published_label_have_no_say(spark):
    refit = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 0), (5, 0)], "id BIGINT, prediction INT")
    published = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "id BIGINT, prediction INT")
    found = {r.id: (r.published, r.prediction) for r in seg.keep_labels(refit, published, k=2).collect()}
    assert found == {1: (1, 1), 2: (0, 0), 3: (0, 0), 4: (None, 1), 5: (None, 1)}
