"""Segmentation as named stages over stored tables, runnable alone, in order, or resumed.

Stages and their tables:

==========  =====================  ===========================================
stage       reads                  writes
==========  =====================  ===========================================
ingest      export lines           raw products with a surrogate ``id``
features    raw products           ``(id, features)``, standardised
cluster     features               ``(id, prediction)``, seeded K-Means
lowest_ids  features               ``(id, prediction)``, Lloyd from lowest ids
publish     predictions            the final clustered table (a copy)
==========  =====================  ===========================================

``run_stage`` reads one stage's input table and replaces its output table.
``StageRunner`` adds restartability: every attempt writes a new folder, and a
stage counts as finished only once a small marker naming that folder has
been written after the table.  A restart skips finished stages, redoes an
unfinished one from its input, and readers only ever see a whole attempt.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from larder.operators.prepare import with_row_id
from larder.plans import segmentation as seg
from larder.sources import export_csv
from larder.sources.files import read_csv
from larder.sources.tables import normalized, overwrite

log = logging.getLogger(__name__)

EXPORT_FEATURES = ("energy-kcal_100g", "proteins_100g", "fat_100g")


def ingest(lines: DataFrame) -> DataFrame:
    """Typed product records of the export lines, with a new surrogate ``id``."""
    schema = export_csv.infer_schema(lines)
    log.info("export columns: %s", schema.ddl())
    return with_row_id(export_csv.typed_records(lines, schema))


def ingest_csv(spark: SparkSession, path: str, target: str, **options) -> int:
    """Load CSV export files into the raw products table with a surrogate ``id``.

    The header names the columns and types are inferred; the ids are written
    with the table, so every later stage sees the same ids.  Replaces
    ``target`` and returns its row count.
    """
    raw = with_row_id(read_csv(spark, path, **options))
    overwrite(raw, target)
    rows = spark.read.parquet(target).count()
    log.info("ingested %d product rows into %s", rows, target)
    return rows


def features_stage(cols: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Stage building standardised ``(id, features)`` rows from raw products over ``cols``."""
    def build(raw: DataFrame) -> DataFrame:
        return seg.build_features(raw, cols).table()
    return build


def cluster(features: DataFrame) -> DataFrame:
    """Stage labelling feature rows with seeded K-Means segments."""
    return seg.cluster(features).predictions


def lowest_ids(features: DataFrame) -> DataFrame:
    """Stage labelling feature rows by five Lloyd updates from the lowest-id rows."""
    model = seg.segment_from_lowest_ids(features)
    return seg.label(features, model.centres).select("id", F.col("prediction").cast("int"))


def publish(predictions: DataFrame) -> DataFrame:
    """Stage previewing the lowest-id labels and passing the predictions on unchanged."""
    shown = seg.preview(predictions.select("id", "prediction"), 5).collect()
    for r in shown:
        log.info("segment preview: %s", r.asDict())
    return predictions.select("id", "prediction")


def stage_functions(feature_cols: Sequence[str] = EXPORT_FEATURES) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """The stages by name, each a function from its input table to its output rows."""
    return {
        "ingest": ingest,
        "features": features_stage(feature_cols),
        "cluster": cluster,
        "lowest_ids": lowest_ids,
        "publish": publish,
    }


def run_stage(spark: SparkSession, name: str, source: str, target: str,
              feature_cols: Sequence[str] = EXPORT_FEATURES) -> None:
    """Run one stage by name: read ``source`` (Parquet), replace ``target``.

    Every output but the raw table is distributed by id.  A stage that fails
    raises before its target is touched whenever the failure is detected
    while planning (empty input, infinite features, a target equal to the
    source).
    """
    if normalized(source) == normalized(target):
        raise ValueError(f"refusing to run stage {name!r}: its target {target!r} is its source")
    fn = stage_functions(feature_cols)[name]
    out = fn(spark.read.parquet(source))
    overwrite(out, target, distribute_by=None if name == "ingest" else "id")


def segment_end_to_end(spark: SparkSession, lines_path: str, root: str,
                       feature_cols: Sequence[str] = EXPORT_FEATURES) -> str:
    """Ingest, build features, cluster and publish in order; returns the final table.

    Tables: ``root/raw``, ``root/features``, ``root/predictions``,
    ``root/clustered``.  Each write replaces its table, so a rerun never
    duplicates rows; a failing stage raises and stops the run.
    """
    plan = [("ingest", lines_path, f"{root}/raw"), ("features", f"{root}/raw", f"{root}/features"),
            ("cluster", f"{root}/features", f"{root}/predictions"),
            ("publish", f"{root}/predictions", f"{root}/clustered")]
    for name, source, target in plan:
        log.info("stage %s: %s -> %s", name, source, target)
        run_stage(spark, name, source, target, feature_cols)
    return f"{root}/clustered"


class StageRunner:
    """Runs stages so that a stopped run can be restarted and completes the same way.

    ``root`` must be a folder shared by all executors (e.g. below
    ``spark.checkpoint.dir``).  Each attempt of a stage writes
    ``root/<stage>/attempt-<id>``; afterwards ``root/_done/<stage>`` records
    that folder.  Old attempts are left in place.
    """

    MARKER_SCHEMA = "stage STRING, path STRING"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, stage: str) -> str:
        return f"{self.root}/_done/{stage}"

    def finished(self, stage: str) -> str | None:
        """The committed table of ``stage``, or None while it is unfinished."""
        try:
            rows = self.spark.read.schema(self.MARKER_SCHEMA).json(self._marker(stage)).collect()
        except AnalysisException:
            return None
        paths = [r["path"] for r in rows if r["stage"] == stage and r["path"]]
        return paths[0] if len(paths) == 1 else None

    def run(self, stage: str, fn: Callable[[DataFrame], DataFrame], source: DataFrame | str,
            distribute_by: str | None = "id") -> str:
        done = self.finished(stage)
        if done is not None:
            log.info("stage %s already finished: %s", stage, done)
            return done
        attempt = f"{self.root}/{stage}/attempt-{uuid.uuid4().hex[:12]}"
        data = self.spark.read.parquet(source) if isinstance(source, str) else source
        overwrite(fn(data), attempt, distribute_by=distribute_by)
        marker = self.spark.createDataFrame([(stage, attempt)], self.MARKER_SCHEMA)
        marker.coalesce(1).write.mode("overwrite").json(self._marker(stage))
        return attempt


def resumable_segmentation(spark: SparkSession, products: DataFrame, root: str,
                           feature_cols: Sequence[str] = seg.NUTRIENTS) -> str:
    """Deterministic segmentation (features, Lloyd from lowest ids, publish) that
    resumes after a stop; returns the final clustered table's folder."""
    runner = StageRunner(spark, root)
    features = runner.run("features", features_stage(feature_cols), products)
    predictions = runner.run("lowest_ids", lowest_ids, features)
    return runner.run("publish", publish, predictions)
