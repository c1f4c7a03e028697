"""Time-series operators on a long table of metric samples.

Input rows are ``(metric, namespace, pod, container, labels, ts, value, ...)``,
one per scraped sample.  A series is the metric plus all its labels (see
``larder.functions.series``).  Conventions shared by the operators:

* Ranges are ``(start, end]`` in epoch microseconds; grid times are multiples
  of ``step`` since the epoch.
* NULL and NaN values are dropped before computing values (``max`` ranks NaN
  highest); of several samples of one series at one time, the largest counts.
* Filters on metric, container and time are plain column predicates, so they
  reach the Parquet scan.

Instead of a range join against a grid, every sample is mapped to the few
grid times whose window contains it (at most ``ceil(window / step)``), then
grouped by ``(series, t)``.  That is one shuffle on a key with many distinct
values, so no single series or pod lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.series import entry_of, render_series, series_id, series_key
from larder.functions.timegrid import DAY_US, HOUR_US, SECOND_US, from_micros, grid_times_covering, in_range, micros
from larder.functions.values import present
from larder.operators.sequence import BUCKET, with_bucket, with_previous

MEMORY = "container_memory_working_set_bytes"
CPU = "container_cpu_usage_seconds_total"
SCRAPE_INTERVAL_US = 10 * SECOND_US
SKETCH_BITS = 14  # a sketch has so many bits of places: a standard error of 0.8 per cent


def select(df: DataFrame, metric: str | None = None, container: str | None = None,
           namespace: str | None = None, pod: str | None = None,
           start_us: int | None = None, end_us: int | None = None) -> DataFrame:
    """Rows matching exact label values and ``start < ts <= end``."""
    cond = F.lit(True)
    for name, val in (("metric", metric), ("container", container), ("namespace", namespace), ("pod", pod)):
        if val is not None:
            cond = cond & (F.col(name) == F.lit(val))
    if start_us is not None:
        cond = cond & (F.col("ts") > from_micros(F.lit(start_us)))
    if end_us is not None:
        cond = cond & (F.col("ts") <= from_micros(F.lit(end_us)))
    return df.where(cond)


def label_values(df: DataFrame, label: str, **selector: str) -> DataFrame:
    """Distinct values of ``label`` among rows matching the exact ``selector`` labels.

    ``label`` and the selector keys are sample columns (metric, namespace,
    pod, container) or keys of the ``labels`` map.
    """
    columns = set(df.columns)

    def col(name: str):
        return F.col(name) if name in columns else F.col("labels").getItem(name)

    cond = F.lit(True)
    for name, value in selector.items():
        cond = cond & (col(name) == F.lit(value))
    return df.where(cond).select(col(label).alias(label)).distinct()


def keyed(df: DataFrame, valid_only: bool = True) -> DataFrame:
    """``series, namespace, pod, container, node, ts_us, value`` with NULL/NaN values dropped.

    ``series`` is the exact struct key of ``larder.functions.series``; jobs
    turn it into text with ``named`` on the rows they return.
    """
    if valid_only:
        df = df.where(present(F.col("value")))
    return df.select(
        series_key().alias("series"), "namespace", "pod", "container",
        F.nullif(F.col("labels").getItem("instance"), F.lit("")).alias("node"),  # an empty label is no label
        micros("ts").alias("ts_us"), "value",
    )


def named(df: DataFrame, col: str = "series") -> DataFrame:
    """Replace the series key column with its ``metric{key="value",...}`` text."""
    return df.withColumn(col, render_series(F.col(col)))


def with_previous_value(samples: DataFrame) -> DataFrame:
    """``id, ts_us, value, prev_ts_us, prev_value``: each sample of a series and the one before it.

    One row per ``(id, ts_us)`` holds the largest value.  Partial aggregation
    before the shuffle collapses repeated deliveries of a sample where they
    are read, so a sample repeated a million times never reaches one task a
    million times.  The rows carry a ``series_id`` instead of the labels, as a
    task holds very many of them; ``with_labels`` brings the labels back.
    """
    narrow = with_bucket(samples.select(series_id(F.col("series")).alias("id"), "ts_us", "value"))
    return with_previous(narrow.groupBy("id", BUCKET, "ts_us").agg(F.max("value").alias("value")), ["id"])


def with_labels(found: DataFrame, samples: DataFrame, columns: list[str]) -> DataFrame:
    """``found`` with the given label columns of ``samples`` in place of its series ``id``."""
    # Each series once; its other label columns follow from it.
    labels = samples.select(series_id(F.col("series")).alias("_id"), *columns).distinct()
    return found.join(labels, F.col("id") == F.col("_id")).drop("id", "_id")


# --- gauges ----------------------------------------------------------------------


def gauge_profile(samples: DataFrame, start_us: int, end_us: int, step_us: int = SCRAPE_INTERVAL_US,
                  lookback_us: int = 30 * SECOND_US) -> DataFrame:
    """Latest value of each series at every grid time ``t`` in (start, end].

    The latest sample in ``(t - lookback, t]`` wins; at equal times the larger
    value.  ``samples`` is the output of ``keyed``.

    A sample holds until the next one of its series, so each grid time is made
    once, by its own sample.  Time is cut into buckets of an hour; a sample
    that still holds in the next bucket is in both.
    """
    window = samples.where(in_range(F.col("ts_us"), start_us - lookback_us, end_us))
    bucket = lambda us: F.floor(us / F.lit(HOUR_US)).cast("bigint")
    held = F.sequence(bucket(F.col("ts_us")), bucket(F.col("ts_us") + F.lit(lookback_us - 1)))
    deduped = window.select("series", "ts_us", "value", F.explode(held).alias(BUCKET)).groupBy(
        "series", BUCKET, "ts_us").agg(F.max("value").alias("value"))
    following = F.lead("ts_us").over(Window.partitionBy("series", BUCKET).orderBy("ts_us"))
    latest = deduped.withColumn("_next", following).select(
        "series", "value", BUCKET, "_next",
        F.explode(grid_times_covering(F.col("ts_us"), step_us, lookback_us)).alias("t_us"),
    ).where(in_range(F.col("t_us"), start_us, end_us) & (bucket(F.col("t_us")) == F.col(BUCKET))
            & (F.col("_next").isNull() | (F.col("t_us") < F.col("_next"))))
    return latest.select("series", "series.namespace", "series.pod", entry_of(F.col("series"), "instance").alias("node"), "t_us", "value")


def peak_gauge(df: DataFrame, by: list[str]) -> DataFrame:
    """Largest value per group and the number of distinct series reaching the group.

    Two partially aggregated steps: per series, then per group.
    """
    per_series = df.groupBy(*by, "series").agg(F.max("value").alias("peak"))
    return per_series.groupBy(*by).agg(F.max("peak").alias("peak_bytes"),
                                       F.count(F.lit(1)).alias("series"))


# --- counters --------------------------------------------------------------------


def counter_increases(samples: DataFrame, max_gap_us: int | None = None) -> DataFrame:
    """Consecutive-sample pairs of each series with their increase.

    ``increase`` is ``v - prev``, or ``v`` after a reset (``v < prev``).  With
    ``max_gap_us``, only pairs at most that far apart are kept.  Output:
    ``id, ts_us, prev_ts_us, value, prev_value, increase``; ``with_labels``
    turns the id into labels.
    """
    paired = with_previous_value(samples).where(F.col("prev_ts_us").isNotNull())
    if max_gap_us is not None:
        paired = paired.where(F.col("ts_us") - F.col("prev_ts_us") <= F.lit(max_gap_us))
    return paired.select("id", "ts_us", "prev_ts_us", "value", "prev_value", _increase().alias("increase"))


def _increase() -> Column:
    """What a counter grew by since the sample before; after a reset, its whole value."""
    value, prev = F.col("value"), F.col("prev_value")
    return F.when(value < prev, value).otherwise(value - prev)


def counter_rate(samples: DataFrame, start_us: int, end_us: int, step_us: int = SCRAPE_INTERVAL_US,
                 window_us: int = 30 * SECOND_US) -> DataFrame:
    """Per-second rate of each counter series at every grid time ``t`` in (start, end].

    Pairs of consecutive samples at most ``window`` apart count at ``t`` when
    their later sample lies in ``(t - window, t]``; the rate is their total
    increase over their total elapsed seconds.  Pairs are formed from all
    samples before cutting to the range, so the first windows can use
    earlier samples.
    """
    window = samples.where(in_range(F.col("ts_us"), start_us - 2 * window_us, end_us))
    pairs = counter_increases(window, max_gap_us=window_us)
    exploded = pairs.select(
        "id", "increase",
        ((F.col("ts_us") - F.col("prev_ts_us")) / F.lit(float(SECOND_US))).alias("elapsed"),
        F.explode(grid_times_covering(F.col("ts_us"), step_us, window_us)).alias("t_us"),
    ).where(in_range(F.col("t_us"), start_us, end_us))
    agg = exploded.groupBy("id", "t_us").agg(F.sum("increase").alias("inc"), F.sum("elapsed").alias("secs"))
    rates = agg.select("id", "t_us", (F.col("inc") / F.col("secs")).alias("rate"))
    return with_labels(rates, window, ["series", "namespace", "pod"]).select("series", "namespace", "pod", "t_us", "rate")


def counter_total(samples: DataFrame, by: list[str]) -> DataFrame:
    """Total increase per group, counting across resets, however far apart samples are.

    A group whose series have a single sample each totals 0.0.
    """
    increase = F.when(F.col("prev_value").isNull(), F.lit(0.0)).otherwise(_increase())
    per_series = with_previous_value(samples).groupBy("id").agg(F.sum(increase).alias("total"))
    return with_labels(per_series, samples, list(dict.fromkeys(["series", *by]))).groupBy(*by).agg(F.sum("total").alias("total"))


def daily_usage(samples: DataFrame, longest_gap_s: float = 30.0) -> DataFrame:
    """CPU hours and memory GiB-hours per namespace and UTC day, and its pods.

    Each sample adds what its series used since the sample before: the
    counter's increase for CPU, the previous value times the seconds since,
    at most ``longest_gap_s``, for memory.  It counts on its own day.
    """
    seconds = (F.col("ts_us") - F.col("prev_ts_us")) / F.lit(float(SECOND_US))
    day = F.date_from_unix_date(F.floor(F.col("ts_us") / F.lit(DAY_US)).cast("int"))
    per_series = with_previous_value(samples).groupBy("id", day.alias("day")).agg(
        F.sum(_increase()).alias("increase"), F.sum(F.col("prev_value") * F.least(seconds, F.lit(longest_gap_s))).alias("held"))
    metric = F.col("series.metric")
    per_pod = with_labels(per_series, samples, ["series"]).groupBy("series.namespace", "series.pod", "day").agg(
        F.sum(F.when(metric == CPU, F.col("increase"))).alias("cpu"), F.sum(F.when(metric == MEMORY, F.col("held"))).alias("memory"))
    total = lambda name, unit: F.coalesce(F.sum(name), F.lit(0.0)) / F.lit(unit)
    return per_pod.groupBy("namespace", "day").agg(
        F.count(F.lit(1)).alias("pods"), total("cpu", 3600.0).alias("cpu_hours"),
        total("memory", 3600.0 * 2**30).alias("memory_gib_hours"))


def reset_counts(samples: DataFrame) -> DataFrame:
    """Samples and resets (value below the previous sample's) per series."""
    per_series = with_previous_value(samples).groupBy("id").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(F.col("value") < F.col("prev_value")).alias("resets"))
    return with_labels(per_series, samples, ["series", "namespace", "pod", "container"])


# --- scrapes ---------------------------------------------------------------------


def scrape_gaps(samples: DataFrame, max_gap_us: int = 15 * SECOND_US,
                interval_us: int = SCRAPE_INTERVAL_US, every_series: DataFrame | None = None) -> DataFrame:
    """Gaps longer than ``max_gap`` between consecutive distinct scrape times of a series.

    ``missed`` is the gap over the interval, rounded half up, minus one.
    ``samples`` is the output of ``keyed(..., valid_only=False)``.  Labels come
    from ``every_series``, where a smaller table holds each series at least once.
    """
    distinct = with_bucket(samples.select(series_id(F.col("series")).alias("id"), "ts_us")).distinct()
    paired = with_previous(distinct, ["id"], values=())
    gaps = paired.where(F.col("ts_us") - F.col("prev_ts_us") > F.lit(max_gap_us))
    missed = F.round((F.col("ts_us") - F.col("prev_ts_us")) / F.lit(float(interval_us)), 0).cast("bigint") - 1
    found = gaps.select("id", from_micros("prev_ts_us").alias("gap_start"),
                        from_micros("ts_us").alias("gap_end"), missed.alias("missed"))
    return with_labels(found, samples if every_series is None else every_series, ["series"]).select("series", "gap_start", "gap_end", "missed")


def arrival_delay_seconds() -> Column:
    """Seconds between a sample's time and its arrival at the store."""
    return (micros("received_at") - micros("ts")) / F.lit(float(SECOND_US))


def late_report(df: DataFrame, late_after_s: float = 300.0) -> DataFrame:
    """Rows, late rows, largest delay and late share per pod."""
    delay = arrival_delay_seconds()
    agg = df.groupBy("namespace", "pod").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > F.lit(late_after_s)).alias("late_rows"),
        F.max(delay).alias("max_delay_seconds"))
    return agg.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def conflicting_duplicates(df: DataFrame) -> DataFrame:
    """(series, ts) groups holding two or more distinct valid values."""
    valid = F.when(present(F.col("value")), F.col("value"))
    data = df.select(series_key().alias("series"), "ts", valid.alias("v"))
    agg = data.groupBy("series", "ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("v").alias("distinct_values"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"))
    return named(agg.where(F.col("distinct_values") >= 2))


def cardinality(df: DataFrame) -> DataFrame:
    """Distinct series, pods and containers, and rows, per metric and namespace.

    Rows collapse to one per series first (partial aggregation), so the
    distinct counts run over the small series table.
    """
    per_series = df.groupBy("metric", "namespace", series_key().alias("series"), "pod", "container").agg(
        F.count(F.lit(1)).alias("rows"))
    return per_series.groupBy("metric", "namespace").agg(
        F.count(F.lit(1)).alias("series"),
        F.count_distinct("pod").alias("pods"),
        F.count_distinct("container").alias("containers"),
        F.sum("rows").alias("rows"))


def approx_cardinality(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct series per metric and namespace."""
    return df.groupBy("metric", "namespace").agg(
        F.approx_count_distinct(series_key(), rsd).cast("bigint").alias("series_estimate"))


def daily_series_sketches(df: DataFrame) -> DataFrame:
    """One small sketch of the distinct series of each UTC ``day``; sketches can be merged."""
    day = F.date_from_unix_date(F.floor(micros("ts") / F.lit(DAY_US)).cast("int"))
    return df.select(day.alias("day"), F.xxhash64(series_key()).alias("series")).groupBy("day").agg(
        F.hll_sketch_agg("series", SKETCH_BITS).alias("sketch"))


def series_per_span(sketches: DataFrame) -> DataFrame:
    """Estimated distinct series of every span between two days with samples, within about one per cent.

    A series active on several days counts once, as sketches are merged and
    not their estimates.
    """
    ends = sketches.select(F.col("day").alias("first_day")).join(sketches, F.col("first_day") <= F.col("day"))
    merged = F.hll_union_agg("sketch").over(Window.partitionBy("first_day").orderBy("day"))
    return ends.select("first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate(merged).alias("series_estimate"))


def downsample(samples: DataFrame, bucket_us: int = 60 * SECOND_US) -> DataFrame:
    """Min, max, mean and count per series and bucket ``[minute, minute + 60 s)``.

    Deduplication by ``(series, ts)`` aggregates partially before its
    shuffle, so repeated deliveries collapse where they are read; the bucket
    aggregate then sees at most one row per sample.
    """
    minute = (F.col("ts_us") - F.pmod(F.col("ts_us"), F.lit(bucket_us))).alias("minute_us")
    data = samples.select("series", "namespace", "pod", "container", "ts_us", "value", minute)
    deduped = data.groupBy("series", "namespace", "pod", "container", "minute_us", "ts_us").agg(
        F.max("value").alias("value"))
    agg = deduped.groupBy("series", "namespace", "pod", "container", "minute_us").agg(
        F.count(F.lit(1)).alias("samples"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("avg_value"))
    return named(agg).select("series", "namespace", "pod", "container", from_micros("minute_us").alias("minute"),
                             "samples", "min_value", "max_value", "avg_value")


def retain(df: DataFrame, as_of_us: int, period_us: int) -> DataFrame:
    """Samples with ``ts`` after ``as_of - period`` (later samples included)."""
    return df.where(F.col("ts") > from_micros(F.lit(as_of_us - period_us)))
