"""Feature assembly and standardisation.

The scaler is fitted with one aggregate (count, mean, sample deviation and the
largest magnitude of every feature); only those O(d) numbers reach the driver.
Standardising is then column arithmetic against literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from larder.session import stored

NUTRIENTS = ("energy_kcal_100g", "proteins_100g", "fat_100g")


@dataclass(frozen=True)
class FeatureStats:
    """Mean and sample standard deviation of one feature over ``rows`` rows."""

    feature: str
    position: int
    rows: int
    mean: float
    stddev: float


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> Column:
    """Ordered numeric columns as one ``ARRAY<DOUBLE>``; string columns are rejected."""
    for c in cols:
        if not isinstance(df.schema[c].dataType, NumericType):
            raise TypeError(f"feature column {c!r} is {df.schema[c].dataType.simpleString()}, not numeric")
    return F.array(*[F.col(c).cast("double") for c in cols]).alias(out)


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> list[FeatureStats]:
    """Fit mean and sample deviation (divisor n - 1) of each column in one pass.

    A single row gives deviation 0.0.  No rows, or an infinite value, fails:
    an infinity would turn every z-score of that feature into NaN.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"), F.max(F.abs(x)).alias(f"a{i}")]
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("cannot fit the scaler: no rows")
    stats = []
    for i, c in enumerate(cols):
        if row[f"a{i}"] is not None and math.isinf(row[f"a{i}"]):
            raise ValueError(f"cannot fit the scaler: column {c!r} holds an infinite value")
        sd = row[f"s{i}"]
        if sd is None or n < 2 or math.isnan(sd):
            sd = 0.0
        stats.append(FeatureStats(c, i, n, float(row[f"m{i}"]), float(sd)))
    return stats


def add_batches(new: DataFrame, store: str, batch: Column, cols: Sequence[str]) -> DataFrame:
    """Bring stored scaler statistics up to date with new rows alone, and return them as they stood after each batch.

    ``store`` is a folder holding one row per ``batch`` and feature: its rows,
    mean and summed squared deviations, which can be merged.  Batches it
    already holds are skipped, so one delivered again changes nothing.  An
    infinite value fails the job before anything is stored.
    """
    spark = new.sparkSession
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols)))
    found = new.select(batch.alias("batch"), pairs.alias("p")).groupBy("batch", "p.feature").agg(
        F.count("p.x").alias("rows"), F.avg("p.x").alias("mean"), (F.var_pop("p.x") * F.count("p.x")).alias("squares"),
        F.max(F.abs("p.x")).alias("largest"))
    found = stored(found, "scaler-batches")
    broken = found.where(F.col("largest") == float("inf")).select("feature").distinct().collect()
    if broken:
        raise ValueError(f"cannot update the scaler: {sorted(r.feature for r in broken)} hold an infinite value")
    kept = "batch DATE, feature STRING, rows BIGINT, mean DOUBLE, squares DOUBLE"
    found.limit(0).select(*(c.split()[0] for c in kept.split(", "))).write.mode("append").parquet(store)  # so that there is a table to read
    known = spark.read.schema(kept).parquet(store)
    found.join(known.select("batch").distinct(), "batch", "left_anti").select(known.columns).write.mode("append").parquet(store)
    every = spark.read.schema(kept).parquet(store)
    # Means are merged as differences from the first batch's, which keeps the squares small.
    order = Window.partitionBy("feature").orderBy("batch")
    shift = F.col("mean") - F.first("mean").over(order)
    total = lambda name: F.sum(name).over(order)
    sums = every.withColumn("first", F.first("mean").over(order)).withColumn("shift", shift)
    sums = sums.withColumn("a", F.col("rows") * F.col("shift")).withColumn("b", F.col("squares") + F.col("a") * F.col("shift"))
    merged = sums.select("batch", "feature", F.col("rows").alias("new_rows"), total("rows").alias("rows"), "first", total("a").alias("a"), total("b").alias("b"))
    spread = F.greatest(F.col("b") - F.col("a") * F.col("a") / F.col("rows"), F.lit(0.0))
    return merged.select("batch", "feature", "new_rows", "rows", (F.col("first") + F.col("a") / F.col("rows")).alias("mean"),
                         F.when(F.col("rows") > 1, F.sqrt(spread / (F.col("rows") - 1))).otherwise(0.0).alias("stddev"))


def z_score(col: Column, s: FeatureStats) -> Column:
    """``(x - mean) / sd``, or 0.0 for a constant feature."""
    if s.stddev == 0.0:
        return F.lit(0.0)
    return (col.cast("double") - F.lit(s.mean)) / F.lit(s.stddev)


def standardize(stats: Sequence[FeatureStats], out: str = "features") -> Column:
    """The array of z-scores of the fitted columns, in fit order."""
    return F.array(*[z_score(F.col(s.feature), s) for s in stats]).alias(out)


def stats_frame(df: DataFrame, stats: Sequence[FeatureStats]) -> DataFrame:
    """Fitted statistics as a small DataFrame (one row per feature)."""
    spark = df.sparkSession
    return spark.createDataFrame(
        [(s.feature, s.position, s.rows, s.mean, s.stddev) for s in stats],
        "feature STRING, position INT, rows BIGINT, mean DOUBLE, stddev DOUBLE",
    )
