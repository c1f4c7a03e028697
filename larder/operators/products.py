"""Reports over the raw product table: copies, latest versions, validation, completeness."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from larder.functions.timegrid import DAY_US, from_micros, micros
from larder.functions.values import finite, present
from larder.operators.features import NUTRIENTS, fit_scaler, z_score
from larder.operators.neighbours import nearest_in_group
from larder.operators.sequence import with_previous
from larder.session import stored
from larder.sources.tables import overwrite

# Physical limits of the nutrient columns: (column, upper bound or None).
# Every checked value must also be finite and not negative.
NUTRIENT_LIMITS = (
    ("energy_kcal_100g", 900.0),
    ("energy_100g", 3800.0),
    ("fat_100g", 100.0),
    ("saturated_fat_100g", 100.0),
    ("carbohydrates_100g", 100.0),
    ("sugars_100g", 100.0),
    ("fiber_100g", 100.0),
    ("proteins_100g", 100.0),
    ("salt_100g", 100.0),
    ("sodium_100g", None),
)

GRADES = ("a", "b", "c", "d", "e")  # best first


def exact_copies(df: DataFrame, key: str = "id") -> DataFrame:
    """Groups of two or more rows equal in every column but ``key``.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, which is
    the rule wanted here; partial aggregation collapses copies before the
    shuffle.
    """
    cols = [c for c in df.columns if c != key]
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(key).alias("min_id"), F.max(key).alias("max_id"))
        .where(F.col("copies") >= 2)
        .select("code", "copies", "min_id", "max_id")
    )


def latest_per_code(df: DataFrame, code: str = "code", modified: str = "last_modified_t",
                    key: str = "id") -> DataFrame:
    """The latest row per code: greatest modification time (NULL lowest), then greatest id.

    ``max`` over a struct compares its fields in order with NULL lowest, so
    one partially aggregated ``groupBy`` does it, however many versions a
    code has.
    """
    latest = F.max(F.struct(F.col(modified).alias("t"), F.col(key).alias("k")))
    return df.groupBy(code).agg(latest.alias("m"), F.count(F.lit(1)).alias("versions")).select(
        F.col(code), F.col("m.k").alias(key), F.col("m.t").alias(modified), "versions")


def change_history(df: DataFrame, code: str = "code", modified: str = "last_modified_t", created: str = "created_t",
                   key: str = "id", nutrients: Sequence[str] = tuple(name for name, _ in NUTRIENT_LIMITS)) -> DataFrame:
    """Every version of a product: ``code, valid_from, valid_to, id, changed``.

    A row counts from its modification time, or its creation where that is
    missing; rows of one code and time are one version, the greatest id
    standing for it.  ``changed`` names the nutrients that differ from the
    version before (NULL and NaN are values of their own).  Neighbouring
    versions are found within months first, so a code that very many products
    share, such as an empty one, is spread over many tasks.
    """
    ordered = [c for c in df.columns if c in set(nutrients)]
    versions = df.groupBy(code, micros(F.coalesce(modified, created)).alias("from_us")).agg(
        F.max(F.struct(key, *ordered)).alias("version"))
    month = 30 * DAY_US
    after = with_previous(versions, [code], ts_us="from_us", values=("version",), bucket_us=month).drop("_bucket")
    # The next version is the previous one on a clock that runs backwards.
    both = with_previous(after.withColumn("back_us", -F.col("from_us")), [code], ts_us="back_us", values=(), bucket_us=month)
    differs = [F.when(~F.col("version")[c].eqNullSafe(F.col("prev_version")[c]), F.lit(c)) for c in ordered]
    changed = F.when(F.col("prev_from_us").isNull(), F.array().cast("array<string>")).otherwise(
        F.array_compact(F.array(*differs)))
    return both.select(code, from_micros("from_us").alias("valid_from"), from_micros(-F.col("prev_back_us")).alias("valid_to"),
                       F.col("version")[key].alias(key), changed.alias("changed"))


KJ_PER_KCAL = 4.184


def repair_energy(df: DataFrame, kcal: str = "energy_kcal_100g", kj: str = "energy_100g") -> DataFrame:
    """All rows with their kilocalories repaired from the kilojoules, and ``repair`` naming what was done.

    ``filled``: the value was missing.  ``kilojoules``: it was given in
    kilojoules.  ``thousandfold``: it was a thousand times too large.
    ``none``: nothing to repair, or no usable kilojoules to go by.  Values
    agree when they are at most one per cent apart; NaN counts as missing.
    """
    given, joules = (F.when(present(F.col(c)), F.col(c)) for c in (kcal, kj))
    expected = joules / F.lit(KJ_PER_KCAL)

    def close(x, y):
        return F.abs(x - y) <= F.lit(0.01) * y

    repair = (
        F.when(~F.coalesce(finite(joules) & (joules > 0), F.lit(False)), "none")
        .when(given.isNull(), "filled")
        .when(close(given, joules), "kilojoules")
        .when(close(given / 1000, expected), "thousandfold")
        .otherwise("none")
    )
    value = (
        F.when(F.col("repair").isin("filled", "kilojoules"), expected)
        .when(F.col("repair") == "thousandfold", given / 1000)
        .otherwise(given)
    )
    return df.withColumn("repair", repair).withColumn(kcal, value)


def nutrient_failures(limits: Sequence[tuple[str, float | None]] = NUTRIENT_LIMITS):
    """``array<struct<column_name, value, reason>>`` of the failing checked values of a row.

    NULL and NaN are missing, not failing.
    """
    checks = []
    for name, upper in limits:
        v = F.col(name).cast("double")
        reason = (
            F.when(F.abs(v) == F.lit(float("inf")), F.lit("infinite"))
            .when(v < 0, F.lit("negative"))
        )
        if upper is not None:
            reason = reason.when(v > F.lit(upper), F.lit(f"above {upper:g}"))
        reason = F.when(present(v), reason)
        checks.append(F.struct(F.lit(name).alias("column_name"), v.alias("value"), reason.alias("reason")))
    return F.filter(F.array(*checks), lambda s: s["reason"].isNotNull())


def write_validated(df: DataFrame, valid_target: str, quarantine_target: str,
                    limits: Sequence[tuple[str, float | None]] = NUTRIENT_LIMITS) -> None:
    """Write rows without a failing value unchanged to ``valid_target``, and the others to
    ``quarantine_target`` with every column and an array ``failures`` of what is wrong."""
    failures = nutrient_failures(limits)
    overwrite(df.where(F.size(failures) == 0), valid_target)
    overwrite(df.withColumn("failures", failures).where(F.size("failures") > 0), quarantine_target)


def completeness_profile(df: DataFrame) -> DataFrame:
    """Per column: NULLs, NaNs, empty strings, and rows where it is the only missing value.

    One aggregate over the table; the per-column results come back as one
    row of 5 x columns counters and are unpivoted into a small table.
    """
    fields = df.schema.fields
    missing = []
    for f in fields:
        m = F.col(f.name).isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            m = m | F.isnan(F.col(f.name))
        missing.append(m.cast("int"))
    n_missing = missing[0]
    for m in missing[1:]:
        n_missing = n_missing + m
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"x{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(c == F.lit("")).alias(f"e{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"e{i}"))
        aggs.append(F.count_if((missing[i] == 1) & (n_missing == 1)).alias(f"s{i}"))
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"), F.col("rows"),
                 F.col(f"n{i}").alias("nulls"), F.col(f"x{i}").alias("nans"), F.col(f"e{i}").alias("empties"),
                 F.col(f"s{i}").alias("sole_cause"))
        for i, f in enumerate(fields)
    ]
    return wide.select(F.inline(F.array(*structs)))


def approx_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float], rank_error: float) -> DataFrame:
    """``(feature, q, value)`` with value within ``rank_error * n`` ranks of the q-quantile.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the cost
    is one pass and a tiny shuffle; its accuracy is set ten times finer than
    the stated error.
    """
    accuracy = int(math.ceil(10.0 / rank_error))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    aggs = [F.percentile_approx(F.col(c).cast("double"), qarr, accuracy).alias(f"p{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        for j, q in enumerate(qs):
            structs.append(F.struct(F.lit(c).alias("feature"), F.lit(float(q)).alias("q"),
                                    F.col(f"p{i}")[j].alias("value")))
    return wide.select(F.inline(F.array(*structs)))


def better_alternatives(df: DataFrame, features: Sequence[str] = NUTRIENTS, category: str = "categories_tags",
                        grade: str = "nutriscore_grade", key: str = "id") -> DataFrame:
    """For each product the most similar one of its category with a better grade: ``id, alternative_id, distance``.

    Similar means the smallest squared distance between standardised
    features.  Products without a category or a grade from a to e, with a
    missing feature or with an impossible nutrient take no part, and products
    that nothing in their category beats are left out.
    """
    ok = F.col(category).isNotNull() & F.col(grade).isin(*GRADES) & (F.size(nutrient_failures()) == 0)
    for name in features:
        ok = ok & present(F.col(name))
    place = F.array_position(F.array(*map(F.lit, GRADES)), F.col(grade)).cast("int")
    rated = stored(df.where(ok).select(key, category, place.alias("grade"), *features), "rated-products")
    stats = [] if rated.isEmpty() else fit_scaler(rated, features)
    axes = [f"x{i}" for i in range(len(stats))]
    if not axes:
        return rated.select(key, F.col(key).alias("alternative_id"), F.lit(0.0).alias("distance"))
    points = rated.select(key, category, "grade", *(z_score(F.col(s.feature), s).alias(x) for s, x in zip(stats, axes)))
    # A product competes in the group of every grade below its own.
    below = F.explode(F.sequence(F.col("grade") + 1, F.lit(len(GRADES)))).alias("grade")
    better = points.where(F.col("grade") < len(GRADES)).select(key, category, below, *axes)
    found = nearest_in_group(points.where(F.col("grade") > 1), better, [category, "grade"], axes, key)
    return found.select(key, F.col("match").alias("alternative_id"), "distance")
