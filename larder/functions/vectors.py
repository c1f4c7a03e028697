"""Feature-array arithmetic as column expressions.

Features are ``ARRAY<DOUBLE>`` columns of a fixed, small width ``d``.  Cluster
centres are O(k x d) numbers held on the driver and inlined as literals, so
distances and nearest-centre lookups compile into one generated expression per
row: no join, no broadcast, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def element(features: str | Column, i: int) -> Column:
    """Element ``i`` (0-based) of an array column."""
    c = F.col(features) if isinstance(features, str) else features
    return c.getItem(i)


def squared_distance(features: str | Column, centre: Sequence[float]) -> Column:
    """Squared Euclidean distance from the array column to a literal point."""
    terms = [(element(features, i) - F.lit(float(x))) * (element(features, i) - F.lit(float(x)))
             for i, x in enumerate(centre)]
    return reduce(lambda a, b: a + b, terms)


def squared_norm(features: str | Column, width: int) -> Column:
    """Squared Euclidean norm of the first ``width`` elements."""
    terms = [element(features, i) * element(features, i) for i in range(width)]
    return reduce(lambda a, b: a + b, terms)


def dot(features: str | Column, point: Sequence[float]) -> Column:
    """Dot product of the array column with a literal point."""
    terms = [element(features, i) * F.lit(float(x)) for i, x in enumerate(point)]
    return reduce(lambda a, b: a + b, terms)


def nearest_centre(features: str | Column, centres: Sequence[Sequence[float]]) -> Column:
    """``struct<distance DOUBLE, prediction INT>`` of the nearest centre.

    Structs compare field by field, so ``least`` picks the smallest distance
    and, among equal distances, the lowest index.
    """
    if not centres:
        raise ValueError("at least one centre is needed")
    options = [
        F.struct(squared_distance(features, c).alias("distance"), F.lit(j).cast("int").alias("prediction"))
        for j, c in enumerate(centres)
    ]
    return options[0] if len(options) == 1 else F.least(*options)
