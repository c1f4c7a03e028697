"""Long sliding windows, busy periods, and load over the time a pod ran.

None of these copies a sample into every window it belongs to, and none needs
all rows of one node or series in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.timegrid import HOUR_US, MINUTE_US, from_micros


def _ceiling(at: Column, step_us: int) -> Column:
    """The next multiple of ``step_us``, or ``at`` itself if it is one."""
    return -F.floor(-at / F.lit(step_us)) * F.lit(step_us)


def rolling_peaks(samples: DataFrame, keys: list[str], values: list[str], window_us: int, step_us: int = MINUTE_US) -> DataFrame:
    """Largest ``values`` of each key in (t - window, t], for every multiple ``t_us`` of the step whose window has one.

    Time is cut into blocks as long as the window.  A window then consists of
    the end of one block and the beginning of the next, so running maxima
    from both sides of each block answer all windows: two rows a step,
    however long the window is.  NULL keys are keys of their own; NULL values
    don't count.
    """
    steps = window_us // step_us
    t = _ceiling(F.col("t_us"), step_us)
    block = F.floor(t / F.lit(step_us) / steps)
    # One row per key and block holds the peaks of its steps, and is then laid out step by step.
    peaks = samples.groupBy(*keys, block.alias("_block"), t.alias("t_us")).agg(*(F.max(v).alias(v) for v in values))
    grid = peaks.select(*keys, "_block").distinct().select(
        *keys, "_block", F.explode(F.sequence(F.col("_block") * steps, F.col("_block") * steps + steps - 1)).alias("_step"))
    rows = peaks.select(*keys, "_block", F.lit(None).cast("long").alias("_step"), "t_us", *values).unionByName(
        grid.withColumn("t_us", F.col("_step") * F.lit(step_us)), allowMissingColumns=True)
    rows = rows.groupBy(*keys, "_block", "t_us").agg(*(F.max(v).alias(v) for v in values))
    side = Window.partitionBy(*keys, "_block")
    since, until = side.orderBy("t_us"), side.orderBy(F.desc("t_us"))
    ran = rows.select(*keys, "t_us", F.struct(*(F.max(v).over(since).alias(v) for v in values)).alias("since"),
                      F.struct(*(F.max(v).over(until).alias(v) for v in values)).alias("until"))
    both = ran.select(*keys, "t_us", "since.*").union(
        # The rest of a block from here on lies in the window that ends a window's length less one step later.
        ran.select(*keys, F.col("t_us") + F.lit(window_us - step_us), "until.*"))
    found = both.groupBy(*keys, "t_us").agg(*(F.max(v).alias(v) for v in values))
    return found.where(F.coalesce(*values).isNotNull())


def busy_periods(rates: DataFrame, above: float, longest_break_us: int, keys: list[str]) -> DataFrame:
    """Periods in which the rate of a key lies above a limit: their ends, and points, mean and peak rate.

    Busy times at most ``longest_break_us`` apart belong together.  ``rates``
    has ``t_us`` and ``rate``.
    """
    gap = f"{longest_break_us + 1} microseconds"  # a session ends just before its gap is over
    busy = rates.where(F.col("rate") > F.lit(above)).withColumn("t", from_micros("t_us"))
    return busy.groupBy(*keys, F.session_window("t", gap).alias("_period")).agg(
        F.min("t").alias("period_start"), F.max("t").alias("period_end"), F.count(F.lit(1)).alias("busy_points"),
        F.avg("rate").alias("avg_rate"), F.max("rate").alias("max_rate")).drop("_period")


def load_during(runs: DataFrame, profile: DataFrame, key: str, place: str, value: str, bucket_us: int = HOUR_US) -> DataFrame:
    """Rows, mean and maximum of a place's ``profile`` while each run lasted: start < t <= end.

    ``runs`` has ``start_us`` and ``end_us``, ``profile`` has ``t_us``.  A run
    meets whole buckets of time as one row each, and single rows only in the
    buckets where it starts and ends, so a run of months is cheap and is not
    one task.  Runs without a row have 0, NULL and NULL.
    """
    bucket = lambda t: F.floor((t - 1) / F.lit(bucket_us))  # of the times after its start, up to its end
    rows = profile.select(F.col(place).alias("_place"), "t_us", bucket(F.col("t_us")).alias("_bucket"), F.col(value).alias("v"))
    whole = rows.groupBy("_place", "_bucket").agg(F.count("v").alias("n"), F.sum("v").alias("total"), F.max("v").alias("peak"))
    lasted = runs.where(F.col("start_us") < F.col("end_us")).select(
        key, F.col(place).alias("_place"), "start_us", "end_us",
        F.explode(F.sequence(bucket(F.col("start_us") + 1), bucket(F.col("end_us")))).alias("_bucket"))
    inside = (F.col("_bucket") * bucket_us >= F.col("start_us")) & ((F.col("_bucket") + 1) * bucket_us <= F.col("end_us"))
    full = lasted.where(inside).join(whole, ["_place", "_bucket"]).select(key, "n", "total", "peak")
    part = lasted.where(~inside).join(rows, ["_place", "_bucket"]).where((F.col("t_us") > F.col("start_us")) & (F.col("t_us") <= F.col("end_us")))
    found = full.unionByName(part.select(key, F.when(F.col("v").isNotNull(), 1).otherwise(0).cast("long").alias("n"), F.col("v").alias("total"), F.col("v").alias("peak")))
    summed = found.groupBy(F.col(key).alias("_key")).agg(F.sum("n").alias("rows"), (F.sum("total") / F.sum("n")).alias("mean"), F.max("peak").alias("peak"))
    return runs.join(summed, F.col(key) == F.col("_key"), "left").drop("_key").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))


def overlapping(runs: DataFrame, key: str, place: str, bucket_us: int = 24 * HOUR_US) -> DataFrame:
    """How many other runs at the same place overlap each one: ``key`` and ``others``.

    Two runs overlap if each started before the other's end.  Those are the
    runs that started before this one's end, less those that had ended by its
    start, so two running counts over the starts and ends answer it, and no
    run is ever compared with another.  Counts run within buckets of time and
    go on from the totals of the buckets before.  No run ends before it starts.
    """
    edge = lambda at, is_start: F.struct(F.col(at).alias("at"), F.lit(is_start).alias("is_start"))
    edges = runs.select(key, F.col(place).alias("_place"), (F.col("start_us") == F.col("end_us")).alias("_brief"),
                        F.explode(F.array(edge("start_us", 1), edge("end_us", 0))).alias("e"))
    edges = edges.select(key, "_place", "_brief", "e.*", F.floor(F.col("e.at") / F.lit(bucket_us)).alias("_bucket"))
    starts, ends = F.sum("is_start"), F.sum(1 - F.col("is_start"))
    before = Window.partitionBy("_place").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = edges.groupBy("_place", "_bucket").agg(starts.alias("s"), ends.alias("e")).select(
        F.col("_place").alias("_p"), F.col("_bucket").alias("_b"), F.sum("s").over(before).alias("s"), F.sum("e").over(before).alias("e"))
    # At equal times ends come first: a run that ends when another starts does not overlap it.
    within = Window.partitionBy("_place", "_bucket").orderBy("at", "is_start").rowsBetween(Window.unboundedPreceding, -1)
    counted = edges.withColumn("started", starts.over(within)).withColumn("ended", ends.over(within)).join(
        totals, F.col("_place").eqNullSafe(F.col("_p")) & (F.col("_bucket") == F.col("_b")))
    number = lambda *names: sum(F.coalesce(n, F.lit(0)) for n in names)
    # A run's own start comes before its end, and is taken off.  The ends of runs that lasted no time come before
    # their starts instead, and must not count at the start of another such run.
    brief = F.sum(F.col("_brief").cast("int")).over(Window.partitionBy("_place", "_bucket", "at", "is_start"))
    counted = counted.withColumn("same", F.when(F.col("_brief"), brief).otherwise(0))
    change = F.when(F.col("is_start") == 1, F.col("same") - number("ended", "e")).otherwise(
        number("started", "s") - F.when(F.col("_brief"), 0).otherwise(1))
    return counted.groupBy(key).agg(F.sum(change).cast("long").alias("others"))
