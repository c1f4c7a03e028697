"""Starting centres that depend on the rows alone."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from larder.operators import clustering
from larder.plans import products
from larder.plans import segmentation as seg


def features(spark, points):
    return spark.createDataFrame([(k, [float(x) for x in p]) for k, p in enumerate(points)], "id long, features array<double>")


def test_same_starts_and_segments_however_the_rows_lie(spark):
    rng = random.Random(4)
    rows = features(spark, [[rng.gauss(5 * (k % 5), 1), rng.gauss(k % 3, 1)] for k in range(3000)])
    layouts = [rows, rows.repartition(13), rows.coalesce(1).orderBy(F.desc("id"))]
    starts = [clustering.repeatable_starts(df, 5) for df in layouts]
    assert starts[0] == starts[1] == starts[2] and len({tuple(c) for _, c in starts[0]}) == 5
    labels = []
    for df in layouts:
        centres = seg.segment_from_spread_starts(df).centres
        labels.append({r.id: r.prediction for r in seg.label(df, centres).collect()})
    assert labels[0] == labels[1] == labels[2]
    assert clustering.repeatable_starts(rows, 5, seed=1) != starts[0]


@pytest.mark.parametrize("points", [[], [[1, 2]], [[0, 0]] * 500 + [[3, 0]] * 2 + [[0, 9]], [[k % 7, 0] for k in range(70)]])
def test_repeated_points_are_picked_once(spark, points):
    starts = clustering.repeatable_starts(features(spark, points), 5)
    assert len(starts) == len({tuple(c) for _, c in starts}) == min(5, len({tuple(p) for p in points}))
    assert all(points[key] == centre for key, centre in starts)


@pytest.mark.parametrize("tables", ["sf0001", "sf001", "odd"])
def test_starts_are_well_spread(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = products.build_product_features(spark, folder)
    cost = lambda centres: seg.label(rows, centres, distance="d").agg(F.sum("d")).first()[0]
    starts = products.repeatable_segment_starts(spark, folder).orderBy("cluster").collect()
    assert [r.cluster for r in starts] == list(range(5))
    assert cost([r.centre for r in starts]) <= 5 * cost(seg.segment_from_lowest_ids(rows).centres)
