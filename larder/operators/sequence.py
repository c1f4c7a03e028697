"""Previous sample of a series, without sorting a whole series in one task.

Counter rates, reset counts and gap reports compare each sample with the one
before it in its series.  ``lag`` over ``Window.partitionBy(series)`` would sort
every sample of a series in a single task, and one series (a database pod
scraped for weeks, or a key holding a third of all rows) would become one
straggler task.

``with_previous`` instead splits each series into time buckets:

1. within ``(series, bucket)`` the window ``lag`` gives the previous sample of
   every row but the first of its bucket;
2. a small aggregate keeps the last sample of each ``(series, bucket)``
   (1/360 of the rows for 10 s samples and one-hour buckets), and a window over
   that small table finds, for each bucket, the last sample of the previous
   non-empty bucket;
3. an equi-join on ``(series, bucket)`` fills in the first row of each bucket.

The data is shuffled once, by ``(series, bucket)``; the window and the join
reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.timegrid import HOUR_US

BUCKET = "_bucket"


def with_bucket(df: DataFrame, ts_us: str = "ts_us", bucket_us: int = HOUR_US) -> DataFrame:
    """Add the time bucket (``_bucket``) of each row, ``floor(ts / bucket)``."""
    return df.withColumn(BUCKET, F.floor(F.col(ts_us) / F.lit(bucket_us)).cast("bigint"))


def with_previous(df: DataFrame, keys: Sequence[str], ts_us: str = "ts_us",
                  values: Sequence[str] = ("value",), prefix: str = "prev_",
                  bucket_us: int = HOUR_US) -> DataFrame:
    """Add ``prev_<ts_us>`` and ``prev_<value>`` columns: the previous row of the series.

    ``keys`` identify a series; rows must be unique per ``(keys, ts_us)``.
    The first row of a series gets NULLs.  A ``_bucket`` column (from
    ``with_bucket``) is used when present, so a caller can partition the
    input by ``(keys, _bucket)`` once for an earlier aggregate as well.
    """
    keys = list(keys)
    cols = [ts_us, *values]
    data = df if BUCKET in df.columns else with_bucket(df, ts_us, bucket_us)
    part = [*keys, BUCKET]
    w = Window.partitionBy(*part).orderBy(ts_us)
    local = data.select("*", *[F.lag(c).over(w).alias(f"_l_{c}") for c in cols])

    # Maxima of single columns are kept in place; a maximum of structs would sort every row first.
    at = F.coalesce(F.col(ts_us), F.lit(-2**63))
    tails = data.groupBy(*part).agg(F.max(ts_us).alias(ts_us), *[F.max_by(c, at).alias(c) for c in values]).select(
        *part, F.struct(*cols).alias("_tail"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = tails.select(*[F.col(c).alias(f"_c_{c}") for c in part], F.lag("_tail").over(wb).alias("_carry"))

    # Null-safe equality keeps the optimizer from adding a not-null filter to
    # the carry side only; both sides then share one scan and one shuffle.
    on = [local[c].eqNullSafe(carry[f"_c_{c}"]) for c in part]
    joined = local.join(carry, on=on, how="left")
    first_in_bucket = F.col(f"_l_{ts_us}").isNull()
    out = joined.select(
        *[F.col(c) for c in data.columns],
        *[F.when(first_in_bucket, F.col("_carry")[c]).otherwise(F.col(f"_l_{c}")).alias(f"{prefix}{c}")
          for c in cols],
    )
    return out
