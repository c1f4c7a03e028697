"""Exact nearest neighbours within groups of any size.

Points that lie near each other are packed into blocks of a few hundred, along
a curve that fills space.  Two blocks' bounding boxes say how near and how far
apart their points can be, which rules out most pairs of blocks: a block of
queries needs no candidates from a box that begins beyond the far side of
another.  Whole ranges of blocks are ruled out first, then single blocks.  Each
block of queries is then compared with one block close to it, point by point,
and after that only with the blocks that could hold anything nearer.

Ranges and blocks hold the same number of points however large the tables are,
and pairs of blocks are dealt evenly, so more rows mean more tasks, not longer
ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import stored

BLOCK = 256
RANGE = 32  # blocks at most
SLACK = 1 + 1e-9  # for the rounding of distances
PAIRS_IN_TASK = 1000  # pairs of blocks; a few seconds of work
CURVE_BITS = 16  # per axis
CURVE_SPAN = 8.0  # the curve tells points apart between minus and plus this; beyond, only boxes do


def _with_curve_place(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Add ``_place`` along the Z-order curve: the bits of all coordinates, interleaved."""
    top = 2**CURVE_BITS
    steps = {f"_step{i}": F.floor((F.least(F.greatest(a, F.lit(-CURVE_SPAN)), F.lit(CURVE_SPAN)) + CURVE_SPAN) * ((top - 1) / (2 * CURVE_SPAN))) for i, a in enumerate(axes)}
    bits = [F.shiftleft(F.col(s).bitwiseAND(F.lit(1 << b)), b * (len(axes) - 1) + i) for i, s in enumerate(steps) for b in range(CURVE_BITS)]
    return points.withColumns(steps).withColumn("_place", reduce(lambda a, b: a.bitwiseOR(b), bits)).drop(*steps)


def _blocks(points: DataFrame, group: Sequence[str], key: str, axes: Sequence[str], name: str) -> DataFrame:
    """Pack points into blocks: the group, ``{name}_range``, ``{name}`` (the block), its box and its points."""
    ranged = _with_curve_place(points, axes).repartitionByRange(*group, "_place", key).withColumn("_part", F.spark_partition_id())
    within = Window.partitionBy(*group, "_part").orderBy("_place", key)
    cut = ranged.withColumn("_cut", F.floor((F.row_number().over(within) - 1) / BLOCK))
    cut = cut.withColumn(f"{name}_range", F.shiftleft(F.col("_part").cast("long"), 40) + F.floor(F.col("_cut") / RANGE))
    packed = cut.groupBy(*group, f"{name}_range", "_cut").agg(
        F.collect_list(F.struct(key, *axes)).alias(f"{name}_points"),
        *(f(a).alias(f"{name}_{side}_{a}") for a in axes for side, f in (("low", F.min), ("high", F.max))),
    )
    return stored(packed.drop("_cut").withColumn(name, F.monotonically_increasing_id()), f"blocks-{name}")


def _box(blocks: DataFrame, name: str, axes: Sequence[str]) -> list[str]:
    return [f"{name}_{side}_{a}" for a in axes for side in ("low", "high")]


def _within_reach(pairs: DataFrame, owner: Sequence[str], axes: Sequence[str]) -> DataFrame:
    """Drop the candidate boxes that begin beyond the far side of another one, for each query box."""
    col = lambda name, side, a: F.col(f"{name}_{side}_{a}")
    gap = [F.greatest(col("c", "low", a) - col("q", "high", a), col("q", "low", a) - col("c", "high", a), F.lit(0.0)) for a in axes]
    span = [F.greatest(F.abs(col("c", "high", a) - col("q", "low", a)), F.abs(col("q", "high", a) - col("c", "low", a))) for a in axes]
    nearest, farthest = (reduce(add, [d * d for d in side]) for side in (gap, span))
    reach = F.min(farthest).over(Window.partitionBy(*owner))
    return pairs.withColumn("_near", nearest).withColumn("_reach", reach).where(F.col("_near") <= F.col("_reach") * SLACK).withColumn("_far", farthest).drop("_reach")


def _closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The closest candidate for every query point, among the blocks that a batch pairs with its own."""
    def unpack(points: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        keys, *axes = points.values.flatten()
        return keys.to_numpy(zero_copy_only=False), np.stack([a.to_numpy(zero_copy_only=False) for a in axes])

    for batch in batches:
        found: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for block, query, candidate in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            (own, x), (other, y) = unpack(query), unpack(candidate)
            apart = sum((a[:, None] - b) ** 2 for a, b in zip(x, y))
            best = apart.argmin(1)
            match, distance = other[best], apart[np.arange(len(own)), best]
            if block in found:
                _, known, least = found[block]
                nearer = (distance < least) | ((distance == least) & (match < known))
                match, distance = np.where(nearer, match, known), np.where(nearer, distance, least)
            found[block] = own, match, distance
        for block, columns in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "match", "distance"]).append_column("q", pa.array([block] * len(columns[0])))


def _compared(pairs: DataFrame, q: DataFrame, c: DataFrame) -> DataFrame:
    """The closest candidates found in ``pairs`` of blocks: ``id, match, distance, q``."""
    # Pairs are small but take long to compare, so their number and not their bytes decides on the tasks.
    offered = pairs.select("q", "c").join(c.select("c", "c_points"), "c").repartition(pairs.count() // PAIRS_IN_TASK + 1, "q")
    met = offered.join(q.select("q", "q_points"), "q").select("q", "q_points", "c_points")
    return met.mapInArrow(_closest, "id long, match long, distance double, q long")


def nearest_in_group(queries: DataFrame, candidates: DataFrame, group: Sequence[str], axes: Sequence[str], key: str = "id") -> DataFrame:
    """For every query the candidate of its group at the smallest squared Euclidean distance: ``key``, ``match``, ``distance``.

    Keys are whole numbers, distinct among the queries; coordinates are
    finite.  Queries whose group has no candidates are left out.  Of
    candidates at one point, the smallest key stands for all.
    """
    q = _blocks(queries.select(key, *group, *axes), group, key, axes, "q")
    # Repeated candidates would make blocks that no bound can part.
    points = candidates.groupBy(*group, *axes).agg(F.min(key).alias(key))
    c = _blocks(points, group, key, axes, "c")

    def ranges(blocks: DataFrame, name: str) -> DataFrame:
        ends = [(F.min if "_low_" in b else F.max)(b).alias(b) for b in _box(blocks, name, axes)]
        return blocks.groupBy(*group, f"{name}_range").agg(*ends)

    far = _within_reach(ranges(q, "q").join(ranges(c, "c"), list(group)), [*group, "q_range"], axes).drop("_near", "_far")
    # First the query ranges are opened, then the candidate ranges that their blocks can still reach.
    opened = far.drop(*_box(q, "q", axes)).join(q.drop("q_points"), [*group, "q_range"])
    opened = _within_reach(opened, ["q"], axes).drop("_near", "_far", *_box(c, "c", axes)).join(c.drop("c_points"), [*group, "c_range"])
    turn = F.row_number().over(Window.partitionBy("q").orderBy("_far", "c"))
    pairs = stored(_within_reach(opened, ["q"], axes).select("q", "c", "_near", turn.alias("_turn")), "block-pairs")
    first = stored(_compared(pairs.where(F.col("_turn") == 1), q, c), "first-matches")
    reach = first.groupBy("q").agg(F.max("distance").alias("_reach"))
    rest = stored(pairs.where(F.col("_turn") > 1).join(reach, "q").where(F.col("_near") <= F.col("_reach") * SLACK).select("q", "c"), "near-pairs")
    found = first.union(_compared(rest, q, c)).groupBy("id").agg(F.min(F.struct("distance", "match")).alias("best"))
    return found.select(F.col("id").alias(key), F.col("best.match").alias("match"), F.col("best.distance").alias("distance"))
