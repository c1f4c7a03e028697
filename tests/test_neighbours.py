"""Exact nearest neighbours and better alternatives against comparing every pair."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from larder.operators import neighbours
from larder.operators.features import NUTRIENTS
from larder.plans import products


def closest(queries, candidates):
    """Distance to the nearest candidate of the same group, by comparing all pairs."""
    groups = defaultdict(list)
    for _, g, *x in candidates:
        groups[g].append(x)
    return {k: min(sum((a - b) ** 2 for a, b in zip(x, y)) for y in groups[g]) for k, g, *x in queries if g in groups}


@pytest.mark.parametrize("block", [4, 256])
def test_nearest_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    rng = random.Random(block)
    # One group holds most rows; points crowd together, repeat, and lie far outside the curve's span.
    point = lambda: [rng.choice([0.0, rng.gauss(0, 0.1), rng.gauss(0, 1), rng.gauss(0, 50)]) for _ in range(3)]
    rows = lambda n, first: [(first + k, rng.choice(["hot", "hot", "hot", "cold", f"g{first % 7}"]), *point()) for k in range(n)]
    asked, offered = rows(500, 0), rows(700, 1000)
    schema = "id long, g string, x double, y double, z double"
    found = neighbours.nearest_in_group(spark.createDataFrame(asked, schema), spark.createDataFrame(offered, schema), ["g"], ["x", "y", "z"]).collect()
    expected, places = closest(asked, offered), {k: x for k, _, *x in offered}
    assert {r.id: r.distance for r in found} == pytest.approx(expected, abs=1e-9)
    own = {k: x for k, _, *x in asked}
    assert all(math.isclose(r.distance, sum((a - b) ** 2 for a, b in zip(own[r.id], places[r.match])), abs_tol=1e-9) for r in found)


def test_comparisons_are_dealt_to_many_tasks(spark, monkeypatch):
    def pairs_of_task(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        pairs = [block for batch in batches for block in batch.column(0).to_pylist()]
        task = TaskContext.get().taskAttemptId()
        yield pa.RecordBatch.from_pydict({"id": [task] * len(pairs), "match": [len(pairs)] * len(pairs), "distance": [1e9] * len(pairs), "q": pairs})

    monkeypatch.setattr(neighbours, "BLOCK", 4)
    monkeypatch.setattr(neighbours, "PAIRS_IN_TASK", 50, raising=False)
    monkeypatch.setattr(neighbours, "_closest", pairs_of_task)
    rng = random.Random(5)
    rows = [(k, "hot", *(rng.gauss(0, 1) for _ in range(3))) for k in range(400)]
    points = spark.createDataFrame(rows, "id long, g string, x double, y double, z double")
    tasks = neighbours.nearest_in_group(points, points, ["g"], ["x", "y", "z"]).collect()
    assert max(t.match for t in tasks) < sum(t.match for t in tasks) / 4


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_better_products_equal_all_pairs(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/product_facts.parquet").collect()]
    limits = {"energy_kcal_100g": 900, "energy_100g": 3800, "sodium_100g": math.inf}
    checked = [c for c in rows[0] if c.endswith("_100g")]
    missing = lambda v: v is None or math.isnan(v)
    bad = lambda r: any(not missing(r[c]) and (math.isinf(r[c]) or not 0 <= r[c] <= limits.get(c, 100)) for c in checked)
    rows = [r for r in rows if r["categories_tags"] is not None and r["nutriscore_grade"] in list("abcde") and not any(missing(r[c]) for c in NUTRIENTS) and not bad(r)]
    scale = []
    for c in NUTRIENTS:
        mean = sum(r[c] for r in rows) / len(rows)
        scale.append((c, mean, math.sqrt(sum((r[c] - mean) ** 2 for r in rows) / (len(rows) - 1))))
    at = {r["id"]: [(r[c] - mean) / sd for c, mean, sd in scale] for r in rows}
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(at[a], at[b]))
    better = lambda r: [o["id"] for o in rows if o["categories_tags"] == r["categories_tags"] and o["nutriscore_grade"] < r["nutriscore_grade"]]
    offers = {r["id"]: better(r) for r in rows}
    expected = {k: min(apart(k, o) for o in others) for k, others in offers.items() if others}
    found = products.suggest_better_products(spark, folder).collect()
    assert {r.id: r.distance for r in found} == pytest.approx(expected, abs=1e-9) and len(found) == len(expected)
    assert all(r.alternative_id in offers[r.id] and apart(r.id, r.alternative_id) <= expected[r.id] + 1e-9 for r in found)


def test_no_rows_give_no_suggestions(spark, sf0001):
    from larder.operators.products import better_alternatives

    assert better_alternatives(spark.read.parquet(f"{sf0001}/product_facts.parquet").limit(0)).columns == ["id", "alternative_id", "distance"]
