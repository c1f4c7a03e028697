"""Named product jobs over a folder of tables.

Every function takes ``(spark, tables_dir)``, reads ``product_facts`` from that
folder and returns a DataFrame.  Jobs whose purpose includes writing a stage
table write it below the session's checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.values import all_present
from larder.operators import clustering, products as prod
from larder.operators.features import NUTRIENTS, add_batches, stats_frame
from larder.operators.prepare import drop_incomplete, preview
from larder.plans import segmentation as seg
from larder.session import fresh_path, read_table
from larder.sources.tables import overwrite

PRODUCTS = "product_facts"


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRODUCTS)


def _features(spark: SparkSession, tables_dir: str) -> seg.Features:
    """The complete products' features, written once so that later steps don't go back to the raw table."""
    built = seg.build_features(_products(spark, tables_dir), NUTRIENTS)
    path = fresh_path(spark, "features")
    overwrite(built.rows, path)
    return seg.Features(spark.read.parquet(path), built.stats)


def _lowest_id_model(spark: SparkSession, tables_dir: str):
    feats = _features(spark, tables_dir)
    model = seg.segment_from_lowest_ids(feats.rows)
    return feats, model


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with a value in every column (NULL, or NaN in DOUBLE columns, is missing)."""
    return drop_incomplete(_products(spark, tables_dir))


def skip_invalid_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose three nutrient features are present, whatever else they miss."""
    df = _products(spark, tables_dir)
    return drop_incomplete(df.select("id", *NUTRIENTS), list(NUTRIENTS))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` lowest-id products: a repeatable preview."""
    return preview(_products(spark, tables_dir).select("id", "code", "product_name"), n)


def count_stage_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the segmentation stages: raw, clean, features and labelled."""
    df = _products(spark, tables_dir)
    feats, model = _lowest_id_model(spark, tables_dir)
    labelled = seg.label(feats.table(), model.centres)
    counts = df.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(all_present(df)).alias("clean"),
    ).first()
    features = feats.table().count()
    labels = labelled.count()
    rows = [("raw", counts["raw"]), ("clean", counts["clean"]), ("features", features), ("labelled", labels)]
    return spark.createDataFrame(rows, "stage STRING, rows BIGINT")


def fit_feature_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of each nutrient feature over the complete products."""
    feats = _features(spark, tables_dir)
    return stats_frame(feats.rows, feats.stats)


def update_feature_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaler statistics as they stood after each month's new products, from stored monthly sums."""
    clean = drop_incomplete(_products(spark, tables_dir))
    month = F.trunc("created_t", "month")
    return add_batches(clean, fresh_path(spark, "scaler"), month, NUTRIENTS).withColumnRenamed("batch", "month")


def build_product_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised ``(id, features)`` rows, written to the features table and read back."""
    feats = _features(spark, tables_dir)
    target = fresh_path(spark, "products_features")
    seg.write_features(feats, target)
    return spark.read.parquet(target)


def assign_nearest_centre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest of the five lowest-id feature rows, and the squared distance to it."""
    feats = _features(spark, tables_dir)
    centres = clustering.lowest_id_centres(feats.rows, seg.K)
    return seg.label(feats.table(), centres, distance="distance").select("id", "prediction", "distance")


def kmeans_from_lowest_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels after five Lloyd updates started from the five lowest-id rows."""
    feats, model = _lowest_id_model(spark, tables_dir)
    return seg.label(feats.table(), model.centres).select("id", "prediction")


def kmeans_convergence_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centres, assigned rows, centre shift and cost of every Lloyd iteration."""
    _, model = _lowest_id_model(spark, tables_dir)
    rows = []
    prev = None
    for it in model.trace:
        for j, c in enumerate(it.centres):
            if prev is None:
                rows.append((it.iteration, j, None, c, None, None))
            else:
                shift = sum((a - b) ** 2 for a, b in zip(c, prev[j])) ** 0.5
                rows.append((it.iteration, j, it.rows[j], c, shift, it.cost[j]))
        prev = it.centres
    return spark.createDataFrame(
        rows, "iteration INT, cluster INT, rows BIGINT, centre ARRAY<DOUBLE>, shift DOUBLE, cost DOUBLE")


def segment_sizes_and_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and standardised centre (mean feature array) of each segment."""
    feats, model = _lowest_id_model(spark, tables_dir)
    labelled = seg.label(feats.table(), model.centres)
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.avg(F.col("features")[i]).alias(f"c{i}") for i in range(feats.width)]
    return labelled.groupBy("prediction").agg(*aggs).select(
        "prediction", "rows", F.array(*[F.col(f"c{i}") for i in range(feats.width)]).alias("centre"))


def segment_profiles_raw_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean energy, protein and fat per 100 g of each segment, in stored units."""
    feats, model = _lowest_id_model(spark, tables_dir)
    labelled = seg.label(feats.rows, model.centres)
    return labelled.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("energy_kcal_100g").alias("avg_energy_kcal"),
        F.avg("proteins_100g").alias("avg_proteins_g"),
        F.avg("fat_100g").alias("avg_fat_g"),
    )


def label_products_with_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product row with its segment, NULL for rows dropped before clustering."""
    feats, model = _lowest_id_model(spark, tables_dir)
    return seg.label_all_rows(_products(spark, tables_dir), feats.stats, model.centres)


def score_new_products_frozen_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every row with finite features against the frozen scaler and centres."""
    feats, model = _lowest_id_model(spark, tables_dir)
    return seg.score_frozen(_products(spark, tables_dir), feats.stats, model.centres)


def silhouette_of_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of the lowest-id labelling, and the number of labels."""
    feats, model = _lowest_id_model(spark, tables_dir)
    labelled = seg.label(feats.table(), model.centres)
    score, clusters = clustering.silhouette(labelled, feats.width)
    return spark.createDataFrame([(score, clusters)], "silhouette DOUBLE, clusters INT")


def silhouette_per_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette per segment; NULL when fewer than two segments have rows."""
    feats, model = _lowest_id_model(spark, tables_dir)
    labelled = seg.label(feats.table(), model.centres)
    moments = clustering.cluster_moments(labelled, feats.width)
    if len(moments) < 2:
        s = F.lit(None).cast("double")
    else:
        s = clustering.silhouette_column(moments, feats.width)
    return labelled.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(s).alias("silhouette"))


def cluster_product_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five seeded K-Means segments of the features, written to the predictions table."""
    feats = _features(spark, tables_dir)
    features_path = fresh_path(spark, "products_features")
    seg.write_features(feats, features_path)
    result = seg.cluster(spark.read.parquet(features_path))
    target = fresh_path(spark, "products_predictions")
    overwrite(result.predictions, target, distribute_by="id")
    return spark.read.parquet(target)


def repeatable_segment_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five well-spread feature rows to start the clustering from, the same however the table is stored."""
    starts = clustering.repeatable_starts(_features(spark, tables_dir).rows, seg.K)
    return spark.createDataFrame([(i, key, centre) for i, (key, centre) in enumerate(starts)], "cluster INT, id BIGINT, centre ARRAY<DOUBLE>")


def choose_segment_count(spark: SparkSession, tables_dir: str, counts: range = range(2, 11), steps: int = 20) -> DataFrame:
    """Cost and silhouette of segmentations into two to ten segments, and which of them is best.

    Each starts from its lowest-id rows.  The best is the smallest count whose
    silhouette is within a millionth of the greatest.
    """
    feats = _features(spark, tables_dir)
    lowest = clustering.lowest_id_centres(feats.rows, max(counts))
    counts = [k for k in counts if k <= len(lowest)]
    rows = []
    for k, (centres, sums) in zip(counts, clustering.lloyd_runs(feats.rows, [lowest[:k] for k in counts], steps)):
        score, segments = clustering.silhouette(seg.label(feats.table(), centres), feats.width)
        rows.append((k, segments, float(sums.cost.sum()), score))
    greatest = max((r[3] for r in rows if r[3] is not None), default=None)
    best = next((r[0] for r in rows if r[3] is not None and r[3] >= greatest - 1e-6), None)
    return spark.createDataFrame([(*r, r[0] == best) for r in rows],
                                 "k INT, segments INT, cost DOUBLE, silhouette DOUBLE, best BOOLEAN")


def refit_segments_keep_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the segments and publish them under the numbers they had before.

    The published table is replaced only once the renamed labels are stored.
    """
    feats, model = _lowest_id_model(spark, tables_dir)
    published, renamed = fresh_path(spark, "products_clustered"), fresh_path(spark, "segments_renamed")
    overwrite(seg.label(feats.table(), model.centres).select("id", "prediction"), published, distribute_by="id")
    refitted = seg.cluster(feats.table()).predictions
    overwrite(seg.keep_labels(refitted, spark.read.parquet(published)), renamed)
    result = spark.read.parquet(renamed)
    overwrite(result.select("id", "prediction"), published, distribute_by="id")
    return result


def publish_product_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the lowest-id labelling to the final clustered table after a preview."""
    feats, model = _lowest_id_model(spark, tables_dir)
    predictions_path = fresh_path(spark, "products_predictions")
    overwrite(seg.label(feats.table(), model.centres).select("id", "prediction"), predictions_path,
              distribute_by="id")
    target = fresh_path(spark, "products_clustered")
    seg.publish(spark.read.parquet(predictions_path), target)
    return spark.read.parquet(target)


def segment_nutriscore_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the Nutri-Score grades of each segment's products are spread.

    Labels come from the lowest-id Lloyd run, computed in place on every
    complete row; the per-segment shares are a window over the small
    (segment, grade) table.
    """
    feats, model = _lowest_id_model(spark, tables_dir)
    labelled = seg.label_all_rows(_products(spark, tables_dir), feats.stats, model.centres,
                                  keep=("nutriscore_grade",)).where(F.col("prediction").isNotNull())
    counts = labelled.groupBy("prediction", "nutriscore_grade").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("prediction"))
    return counts.select("prediction", "nutriscore_grade", "rows", (F.col("rows") / total).alias("share"))


# --- product reports -------------------------------------------------------------


def duplicate_product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of products exported more than once with identical content (all columns but id)."""
    return prod.exact_copies(_products(spark, tables_dir))


def latest_product_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each product code, and how many versions it has."""
    return prod.latest_per_code(_products(spark, tables_dir))


def product_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each product code, when it was valid, and the nutrients it changed."""
    return prod.change_history(_products(spark, tables_dir))


def repair_energy_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired kilocalories of every product; the whole repaired table is written for the segmentation to read."""
    target = fresh_path(spark, "products_repaired")
    overwrite(prod.repair_energy(_products(spark, tables_dir)), target)
    return spark.read.parquet(target).select("id", "energy_kcal_100g", "repair")


def suggest_better_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product the most similar one of its category with a better Nutri-Score grade."""
    return prod.better_alternatives(_products(spark, tables_dir))


def validate_product_nutrients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing (id, column) pairs; valid and quarantined rows are written to their tables."""
    df = _products(spark, tables_dir)
    valid_path = fresh_path(spark, "products_valid")
    quarantine_path = fresh_path(spark, "products_quarantine")
    prod.write_validated(df, valid_path, quarantine_path)
    failing = spark.read.parquet(quarantine_path).select("id", "code", F.explode("failures").alias("f"))
    return failing.select("id", "code", "f.column_name", "f.value")


def column_completeness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per products column, and how often each column alone removes a row."""
    return prod.completeness_profile(_products(spark, tables_dir))


def approx_nutrient_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles and 99th percentile of each feature nutrient (0.1% rank error)."""
    df = drop_incomplete(_products(spark, tables_dir).select(*NUTRIENTS), list(NUTRIENTS))
    return prod.approx_quantiles(df, NUTRIENTS, (0.25, 0.5, 0.75, 0.99), rank_error=0.001)


def approx_distinct_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct product codes and brand strings (HyperLogLog sketches)."""
    # 2^16 registers: 0.4% relative standard deviation puts the 2% bound at five deviations.
    # Sketches skip empty text, so they take hashes.
    distinct = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), 16))
    return _products(spark, tables_dir).agg(distinct("code").alias("codes"), distinct("brands").alias("brands"))
