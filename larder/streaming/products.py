"""Products that arrive as a stream: scored with a frozen model, or moving the segment centres along."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from larder.functions.timegrid import DAY_US
from larder.functions.vectors import nearest_centre
from larder.operators.features import FeatureStats, standardize
from larder.operators.prepare import drop_incomplete
from larder.plans.segmentation import score_frozen
from larder.sources.tables import exists

CENTRES = "cluster INT, rows BIGINT, weight DOUBLE, centre ARRAY<DOUBLE>"


def product_source(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Parquet product files as a stream; all files that are new together make one batch."""
    return spark.readStream.schema(schema).parquet(folder)


def score(products: DataFrame, stats: Sequence[FeatureStats], centres: Sequence[Sequence[float]],
          path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write ``(id, prediction, distance)`` for every arriving row with finite features.

    The scaler and centres are literals in the plan, so scoring is a
    stateless projection; the file sink and checkpoint make each row land
    exactly once across restarts.
    """
    scored = score_frozen(products, stats, centres)
    return (scored.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**(trigger or {"availableNow": True})).start())


def adapt_centres(products: DataFrame, stats: Sequence[FeatureStats], start: Sequence[Sequence[float]], path: str,
                  checkpoint: str, keep: float = 0.5, trigger: dict | None = None) -> StreamingQuery:
    """Let segment centres follow the products of each year, older years losing weight by ``keep``.

    Every complete product counts for the centre nearest before its year.  A
    centre of weight ``w`` that gets ``m`` rows moves to the mean of both,
    weighted ``keep * w`` and ``m``; without rows it stays and only loses
    weight.  ``start`` are the first centres, with weight 0.

    The centres after each year (UTC, of ``created_t``) are stored in a folder
    of their own below ``path``, computed from the year before.  So a restart,
    or a year delivered again, writes the same centres again.  A year must
    arrive whole, in one batch, and years in order.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("created_t") / F.lit(DAY_US)).cast("int"))
    rows = drop_incomplete(products).select(F.year(day).alias("year"), standardize(stats))

    def before(spark: SparkSession, year: int) -> list[tuple[float, list[float]]]:
        stored = []
        if exists(spark, path):
            states = spark.read.schema(f"{CENTRES}, year INT").parquet(path).where(F.col("year") < year)
            last = states.agg(F.max("year")).first()[0]
            stored = states.where(F.col("year") == last).orderBy("cluster").collect() if last is not None else []
        return [(r.weight, list(r.centre)) for r in stored] or [(0.0, list(map(float, c))) for c in start]

    def move(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        for (year,) in batch.select("year").distinct().orderBy("year").collect():
            state = before(spark, year)
            cluster = nearest_centre("features", [centre for _, centre in state])["prediction"]
            means = F.array(*(F.avg(F.col("features")[i]) for i in range(len(stats))))
            seen = batch.where(F.col("year") == year).groupBy(cluster.alias("cluster")).agg(F.count("*").alias("m"), means.alias("mean"))
            found = {r.cluster: (r.m, r.mean) for r in seen.collect()}
            moved = []
            for k, (weight, centre) in enumerate(state):
                m, mean = found.get(k, (0, centre))
                old = keep * weight
                if m:
                    centre = [(old * c + m * x) / (old + m) for c, x in zip(centre, mean)]
                moved.append((k, m, old + m, centre))
            spark.createDataFrame(moved, CENTRES).coalesce(1).write.mode("overwrite").parquet(f"{path}/year={year}")

    return (rows.writeStream.foreachBatch(move).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def centres_by_year(spark: SparkSession, path: str) -> DataFrame:
    """The centres that ``adapt_centres`` stored: ``year, cluster, rows, weight, centre``."""
    return spark.read.schema(f"{CENTRES}, year INT").parquet(path).select("year", "cluster", "rows", "weight", "centre")
