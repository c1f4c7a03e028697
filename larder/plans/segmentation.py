"""The product segmentation jobs: build features, cluster, score and publish.

Each stage is a function of DataFrames, usable alone or chained:

1. ``build_features``  drop incomplete rows, fit the scaler, standardise the
   three nutrients into ``features ARRAY<DOUBLE>`` keyed by ``id``.
2. ``segment_from_lowest_ids`` / ``cluster``  fit five segments.
3. ``publish``  preview and copy the labels to the final table.

Only model state (O(k x d) numbers) reaches the driver; every row-level step
is a Spark plan.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.values import all_present, finite
from larder.operators import clustering
from larder.operators.features import NUTRIENTS, FeatureStats, assemble, fit_scaler, standardize, z_score
from larder.operators.prepare import drop_incomplete, preview
from larder.functions.vectors import nearest_centre
from larder.sources.tables import overwrite, reads_from

log = logging.getLogger(__name__)

K = 5
LLOYD_STEPS = 5


@dataclass
class Features:
    """Standardised rows (``id``, the raw feature columns, ``features``) and the scaler."""

    rows: DataFrame
    stats: list[FeatureStats]

    @property
    def width(self) -> int:
        return len(self.stats)

    def table(self) -> DataFrame:
        return self.rows.select("id", "features")


def build_features(raw: DataFrame, cols: Sequence[str] = NUTRIENTS, key: str = "id") -> Features:
    """Drop rows missing any column, fit mean and sample deviation, standardise.

    Fails (before anything is written) on an empty result, an infinite
    feature value, or a feature column that isn't numeric, which it names.
    """
    assemble(raw, cols)
    kept = drop_incomplete(raw)
    stats = fit_scaler(kept, cols)
    rows = kept.select(F.col(key).alias("id"), *[F.col(c) for c in cols], standardize(stats))
    return Features(rows, stats)


def write_features(features: Features, target: str, parts: int | None = None) -> None:
    """Overwrite the features table, distributed by id."""
    overwrite(features.table(), target, distribute_by="id", parts=parts)


def segment_from_lowest_ids(features: DataFrame, k: int = K, steps: int = LLOYD_STEPS,
                            column: str = "features") -> clustering.LloydResult:
    """Lloyd's algorithm for ``steps`` updates from the ``k`` lowest-id feature rows."""
    initial = clustering.lowest_id_centres(features, k, column)
    return clustering.lloyd(features, initial, steps, features=column)


def segment_from_spread_starts(features: DataFrame, k: int = K, steps: int = LLOYD_STEPS, seed: int = 0,
                               column: str = "features") -> clustering.LloydResult:
    """Lloyd's algorithm from well-spread starts; the same rows give the same segments, however they are stored."""
    starts = clustering.repeatable_starts(features, k, seed, features=column)
    return clustering.lloyd(features, [centre for _, centre in starts], steps, features=column)


def label(features: DataFrame, centres: Sequence[Sequence[float]], column: str = "features",
          distance: str | None = None) -> DataFrame:
    """Feature rows with ``prediction``, the nearest centre (and its squared ``distance``)."""
    return clustering.assign(features, centres, features=column, distance=distance)


def score_frozen(products: DataFrame, stats: Sequence[FeatureStats], centres: Sequence[Sequence[float]]) -> DataFrame:
    """Score every row whose features are finite with a frozen scaler and centres.

    Other columns may be missing: only the feature columns are required.
    """
    ok = None
    for s in stats:
        c = finite(F.col(s.feature))
        ok = c if ok is None else ok & c
    z = F.array(*[z_score(F.col(s.feature), s) for s in stats])
    near = nearest_centre(z, centres)
    return products.where(ok).select("id", near["prediction"].alias("prediction"),
                                     near["distance"].alias("distance"))


def label_all_rows(products: DataFrame, stats: Sequence[FeatureStats],
                   centres: Sequence[Sequence[float]], keep: Sequence[str] = ("id", "code", "product_name")) -> DataFrame:
    """Every product row with its label, NULL for rows dropped before clustering.

    The label is a pure function of the row, the scaler and the centres, so
    it is computed in place instead of joining the labels back by id.
    """
    z = F.array(*[z_score(F.col(s.feature), s) for s in stats])
    near = nearest_centre(z, centres)
    kept = all_present(products)
    return products.select(*keep, F.when(kept, near["prediction"]).alias("prediction"))


@dataclass
class ClusterResult:
    """Labels, centres, row count, silhouette and iterations of a clustering run."""
    predictions: DataFrame
    centres: list[list[float]]
    rows: int
    silhouette: float | None
    iterations: int


def cluster(features: DataFrame, k: int = K, seed: int = 42, max_iter: int = 20, tol: float = 1e-4,
            column: str = "features") -> ClusterResult:
    """Fit K-Means (k-means|| start, seeded) and label every row.

    The features are cached for the fit, the row count is logged, and the
    silhouette of the labelling is computed as a side output.  Each row is
    labelled with the nearest of the fitted centres (ties to the lower
    index).
    """
    data = features.select("id", column).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = data.count()
        log.info("clustering %d feature rows into %d segments", rows, k)
        if rows == 0:
            raise ValueError("no feature rows to cluster")
        fit = clustering.fit_kmeans(data, k=k, seed=seed, max_iter=max_iter, tol=tol, features=column)
        centres = fit.centres
        labelled = clustering.assign(data, centres, features=column)
        width = len(centres[0])
        score, _ = clustering.silhouette(labelled, width, features=column)
        log.info("silhouette of %d segments: %s", len(centres), score)
        predictions = labelled.select("id", F.col("prediction").cast("int"))
        return ClusterResult(predictions, centres, rows, score, fit.iterations)
    finally:
        data.unpersist()


def keep_labels(refitted: DataFrame, published: DataFrame, k: int = K) -> DataFrame:
    """Rename the segments of a refit after the published ones: ``id, published, prediction``.

    Of all one-to-one renamings within 0..k-1, the one that leaves most rows
    with their published label is taken.  It is found on the k x k table of
    how often each pair of labels meets; rows new since the last run have no
    published label and no say.
    """
    both = refitted.select("id", F.col("prediction").alias("refit")).join(
        published.select("id", F.col("prediction").alias("published")), "id", "left")
    met = {(r["refit"], r["published"]): r["count"] for r in both.groupBy("refit", "published").count().collect()}
    names = max(permutations(range(k)), key=lambda new: sum(met.get((old, name), 0) for old, name in enumerate(new)))
    renamed = F.element_at(F.array(*map(F.lit, names)), F.col("refit") + 1)
    return both.select("id", "published", renamed.alias("prediction"))


def publish(predictions: DataFrame, target: str, n_preview: int = 5, parts: int | None = None) -> list:
    """Preview the lowest-id labels and copy the predictions unchanged to ``target``.

    The target must differ from the source; the write replaces the table, so
    a rerun leaves one copy.  Returns the preview rows.
    """
    if reads_from(predictions, target):
        raise ValueError(f"refusing to publish to {target!r}: it is the source table")
    shown = preview(predictions, n_preview).collect()
    for r in shown:
        log.info("segment preview: %s", r.asDict())
    overwrite(predictions.select("id", "prediction"), target, distribute_by="id", parts=parts)
    return shown
