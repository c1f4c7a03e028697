"""K-Means clustering and silhouette scoring over ``ARRAY<DOUBLE>`` features.

Two fitting paths:

* ``fit_kmeans`` wraps MLlib's ``KMeans`` (k-means|| start, seeded), as the
  default for production segmentation.
* ``lloyd`` runs Lloyd's algorithm from given centres, one distributed
  aggregate per iteration, so that a run is repeatable whatever the
  partitioning.

Both keep only O(k x d) numbers on the driver.  ``silhouette`` needs no
pairwise join: the mean squared distance from a point to all rows of a
cluster follows from the cluster's size, vector sum and mean squared norm.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.vectors import dot, element, nearest_centre, squared_norm


def assign(df: DataFrame, centres: Sequence[Sequence[float]], features: str = "features",
           prediction: str = "prediction", distance: str | None = None) -> DataFrame:
    """Label every row with its nearest centre (ties to the lower index)."""
    near = nearest_centre(features, centres)
    cols = [F.col("*"), near["prediction"].alias(prediction)]
    if distance:
        cols.append(near["distance"].alias(distance))
    return df.select(*cols)


def lowest_id_centres(df: DataFrame, k: int, features: str = "features", key: str = "id") -> list[list[float]]:
    """Feature arrays of the ``k`` rows with the lowest key, in key order."""
    rows = df.select(key, features).orderBy(key).limit(k).collect()
    return [list(r[features]) for r in rows]


def repeatable_starts(df: DataFrame, k: int, seed: int = 0, rounds: int = 3, features: str = "features",
                      key: str = "id") -> list[tuple[int, list[float]]]:
    """Up to ``k`` rows, as (key, features), to start a clustering from: well spread, and the same however ``df`` is partitioned.

    k-means||: each round draws rows in proportion to their squared distance
    from those drawn so far.  The draw takes the rows whose waiting times,
    exponential with that rate and made from a hash of the key, end first, so
    it depends on the rows alone and needs no total.  Of the few rows drawn,
    weighted by the rows nearest to each, those are kept that lower the cost
    most.  No two have equal features.
    """
    first = df.orderBy(F.xxhash64(key, F.lit(seed)), key).select(key, features).limit(1).collect()
    drawn = {tuple(row[features]): row[key] for row in first}
    turn = 0
    while drawn and (turn < rounds or len(drawn) < k):
        turn += 1
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed + turn)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        away = df.select(key, features, nearest_centre(features, list(drawn))["distance"].alias("away"), uniform.alias("u"))
        found = away.where("away > 0").orderBy(-F.log("u") / F.col("away"), key).select(key, features).limit(2 * k).collect()
        if not found:
            break
        for row in found:
            drawn.setdefault(tuple(row[features]), row[key])
    if not drawn:
        return []
    points, weights = np.array(list(drawn)), np.zeros(len(drawn))
    for row in df.groupBy(nearest_centre(features, list(drawn))["prediction"].alias("p")).count().collect():
        weights[row["p"]] = row["count"]
    apart = ((points[:, None] - points) ** 2).sum(2)
    left, starts = np.full(len(points), np.inf), []
    for _ in range(min(k, len(points))):
        cost = (np.minimum(left[:, None], apart) * weights[:, None]).sum(0)
        cost[starts] = np.inf
        starts.append(int(cost.argmin()))
        left = np.minimum(left, apart[:, starts[-1]])
    keys = list(drawn.values())
    return [(keys[i], points[i].tolist()) for i in starts]


@dataclass
class LloydIteration:
    """One Lloyd step: rows assigned to the previous centres, and the new centres."""

    iteration: int
    centres: list[list[float]]
    rows: list[int] | None = None
    cost: list[float] | None = None


@dataclass
class LloydResult:
    """Final centres and the per-iteration trace of a Lloyd run."""
    centres: list[list[float]]
    trace: list[LloydIteration] = field(default_factory=list)


def _cluster_sums(df: DataFrame, centres: Sequence[Sequence[float]], width: int) -> dict[int, dict]:
    """Rows, cost and coordinate means of the rows nearest each centre.

    One aggregate grouped by the nearest centre over the cached coordinate
    columns; partial aggregation leaves at most k rows per task to shuffle.
    """
    cols = [F.col(f"x{i}") for i in range(width)]
    near = nearest_centre(F.array(*cols), centres)
    assigned = df.select(near["prediction"].alias("p"), near["distance"].alias("d"), *cols)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("d").alias("cost")]
    aggs += [F.sum(f"x{i}").alias(f"s{i}") for i in range(width)]
    out = {}
    for r in assigned.groupBy("p").agg(*aggs).collect():
        n = int(r["n"])
        out[int(r["p"])] = {"n": n, "cost": float(r["cost"]), "mean": [float(r[f"s{i}"]) / n for i in range(width)]}
    return out


def lloyd(df: DataFrame, initial: Sequence[Sequence[float]], iterations: int,
          features: str = "features", tol: float | None = None) -> LloydResult:
    """Run Lloyd's algorithm from ``initial`` centres.

    Each iteration is one aggregate grouped by the nearest centre over the
    cached coordinates, so only O(k x d) numbers per task cross the network.
    A centre without rows stays where it is.  With ``tol`` set, iteration stops
    once no centre moves more than ``tol``.  The input is persisted for the
    duration and released afterwards.
    """
    centres = [list(map(float, c)) for c in initial]
    if not centres:
        raise ValueError("no initial centres: the input has no rows")
    width = len(centres[0])
    trace = [LloydIteration(0, [list(c) for c in centres])]
    data = df.select(*[element(features, i).alias(f"x{i}") for i in range(width)]).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        for it in range(1, iterations + 1):
            sums = _cluster_sums(data, centres, width)
            new = []
            rows, cost = [], []
            for j, c in enumerate(centres):
                r = sums.get(j)
                if r is None:
                    new.append(list(c))
                    rows.append(0)
                    cost.append(0.0)
                else:
                    new.append(r["mean"])
                    rows.append(r["n"])
                    cost.append(r["cost"])
            shift = max(sum((a - b) ** 2 for a, b in zip(c0, c1)) ** 0.5 for c0, c1 in zip(centres, new))
            centres = new
            trace.append(LloydIteration(it, [list(c) for c in centres], rows, cost))
            if tol is not None and shift <= tol:
                break
    finally:
        data.unpersist()
    return LloydResult(centres, trace)


@dataclass
class RunSums:
    """Rows, cost and coordinate sums around each centre of one run."""

    rows: np.ndarray
    cost: np.ndarray
    total: np.ndarray


def _sums_of_runs(data: DataFrame, runs: Sequence[np.ndarray]) -> list[RunSums]:
    """Assign every row to its nearest centre in each run (ties to the lower index), in one pass for all runs.

    A task returns one row per run and centre, whatever it read.
    """
    width = runs[0].shape[1]
    names = ["run", "centre", "n", "cost", *(f"s{i}" for i in range(width))]

    def add_up(batches):
        sums = [np.zeros((len(centres), 2 + width)) for centres in runs]
        for batch in batches:
            x = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for centres, total in zip(runs, sums):
                away = sum((x[i][:, None] - centres[:, i]) ** 2 for i in range(width))
                near = away.argmin(1)
                for k, weight in enumerate([None, away.min(1), *x]):
                    total[:, k] += np.bincount(near, weight, len(centres))
        rows = np.concatenate([np.c_[np.full(len(s), r), np.arange(len(s)), s] for r, s in enumerate(sums)])
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in rows.T], names=names)

    parts = data.mapInArrow(add_up, ", ".join(f"{name} double" for name in names))
    found = [np.zeros((len(centres), 2 + width)) for centres in runs]
    for r in parts.groupBy("run", "centre").agg(*(F.sum(name).alias(name) for name in names[2:])).collect():
        found[int(r["run"])][int(r["centre"])] = r[2:]
    return [RunSums(f[:, 0].astype(int), f[:, 1], f[:, 2:]) for f in found]


def lloyd_runs(df: DataFrame, starts: Sequence[Sequence[Sequence[float]]], iterations: int,
               features: str = "features") -> list[tuple[list[list[float]], RunSums]]:
    """Run Lloyd's algorithm from several sets of starting centres side by side.

    The rules are those of ``lloyd``, but the runs share each pass over the
    rows.  Returns the final centres of each run, and the sums of the rows
    assigned to them.
    """
    runs = [np.array(start, float) for start in starts]
    if not runs:
        return []
    data = df.select(*[element(features, i).alias(f"x{i}") for i in range(runs[0].shape[1])]).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(iterations):
            sums = _sums_of_runs(data, runs)
            runs = [np.where(s.rows[:, None] > 0, s.total / np.maximum(s.rows, 1)[:, None], centres)
                    for s, centres in zip(sums, runs)]
        return [(centres.tolist(), s) for centres, s in zip(runs, _sums_of_runs(data, runs))]
    finally:
        data.unpersist()


@dataclass
class KMeansFit:
    """Centres, iterations used and training cost of an MLlib K-Means fit."""
    centres: list[list[float]]
    iterations: int
    cost: float


def fit_kmeans(df: DataFrame, k: int = 5, seed: int = 42, max_iter: int = 20, tol: float = 1e-4,
               features: str = "features") -> KMeansFit:
    """Fit MLlib K-Means (Euclidean, k-means|| start) on an array feature column.

    The vectors are cached for the iterations and released afterwards.
    """
    vec = df.select(array_to_vector(F.col(features)).alias("v")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="v",
                       distanceMeasure="euclidean").fit(vec)
        summary = model.summary
        return KMeansFit([list(map(float, c)) for c in model.clusterCenters()],
                         int(summary.numIter), float(summary.trainingCost))
    finally:
        vec.unpersist()


# --- silhouette -----------------------------------------------------------------


@dataclass
class ClusterMoments:
    """Size, vector sum and mean squared norm of one cluster's rows."""
    label: int
    n: int
    total: list[float]
    mean_sq_norm: float


def cluster_moments(df: DataFrame, width: int, features: str = "features",
                    prediction: str = "prediction") -> list[ClusterMoments]:
    """Size, vector sum and mean squared norm per label: k rows to the driver."""
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(squared_norm(features, width)).alias("q")]
    aggs += [F.sum(element(features, i)).alias(f"s{i}") for i in range(width)]
    rows = df.groupBy(prediction).agg(*aggs).collect()
    return sorted(
        (ClusterMoments(int(r[prediction]), int(r["n"]), [float(r[f"s{i}"]) for i in range(width)], float(r["q"]))
         for r in rows),
        key=lambda m: m.label,
    )


def _mean_distance(features: str, width: int, m: ClusterMoments) -> Column:
    """Mean squared distance from the row to all rows of cluster ``m`` (itself included)."""
    centroid = [t / m.n for t in m.total]
    return squared_norm(features, width) + F.lit(m.mean_sq_norm) - F.lit(2.0) * dot(features, centroid)


def silhouette_column(moments: Sequence[ClusterMoments], width: int, features: str = "features",
                      prediction: str = "prediction") -> Column:
    """Per-row silhouette ``s(x)`` under squared Euclidean distance.

    ``a`` is the mean distance to the other rows of the own cluster (the mean
    over the whole cluster scaled by n / (n - 1)), ``b`` the smallest mean
    distance to another cluster; ``s = (b - a) / max(a, b)``, 0 for a one-row
    cluster or when ``a = b``.  Needs at least two clusters.
    """
    label = F.col(prediction)
    means = {m.label: _mean_distance(features, width, m) for m in moments}
    own = F.lit(None).cast("double")
    own_n = F.lit(None).cast("bigint")
    for m in moments:
        own = F.when(label == F.lit(m.label), means[m.label]).otherwise(own)
        own_n = F.when(label == F.lit(m.label), F.lit(m.n)).otherwise(own_n)
    a = F.when(own_n > 1, own * own_n / (own_n - F.lit(1))).otherwise(F.lit(0.0))
    big = F.lit(float("inf"))
    b = big
    for m in moments:
        b = F.least(b, F.when(label != F.lit(m.label), means[m.label]).otherwise(big))
    denom = F.greatest(a, b)
    return (
        F.when((own_n <= 1) | (a == b) | (denom == F.lit(0.0)), F.lit(0.0))
        .otherwise((b - a) / denom)
    )


def silhouette(df: DataFrame, width: int, features: str = "features", prediction: str = "prediction"):
    """Mean silhouette and number of labels; the score is None with fewer than two labels."""
    moments = cluster_moments(df, width, features, prediction)
    if len(moments) < 2:
        return None, len(moments)
    score = df.agg(F.avg(silhouette_column(moments, width, features, prediction)).alias("s")).first()["s"]
    return float(score), len(moments)


def to_vectors(df: DataFrame, features: str = "features", out: str = "features_vec") -> DataFrame:
    """Array features as MLlib vectors; a NULL array or element fails."""
    return df.withColumn(out, array_to_vector(F.col(features)))


def to_arrays(df: DataFrame, vec: str = "features_vec", out: str = "features") -> DataFrame:
    """MLlib vectors back to ``ARRAY<DOUBLE>`` for storage."""
    return df.withColumn(out, vector_to_array(F.col(vec)))
