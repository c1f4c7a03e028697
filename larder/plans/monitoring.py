"""Named monitoring jobs over ``metric_samples``, ``pod_runs`` and ``scrape_targets``.

These are the job dashboard's panels and pickers, and the reports used to size
the workflow's resource limits, as ``(spark, tables_dir)`` functions.  The
dashboard range and grid are parameters with the dashboard's defaults: a
three-week range, a 10 s grid (the scrape interval), a 30 s window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.timegrid import DAY_US, MINUTE_US, SECOND_US, from_micros, in_range, micros, to_micros
from larder.functions.series import entry_of, legend
from larder.functions.values import present
from larder.operators import relabel, store
from larder.operators import samples as S
from larder.operators import windows as W
from larder.session import fresh_path, read_table, stored

# Dashboard time range (start, end] and the retention setting of the store.
RANGE_START = "2026-02-02T00:00:00Z"
RANGE_END = "2026-02-23T00:00:00Z"
RETENTION_AS_OF = "2026-02-23T00:00:00Z"
RETENTION_DAYS = 14
# Dashboard selection: the pod series panel and the pod picker.
PANEL_NAMESPACE = "warehouse"
PANEL_POD = "warehouse-db-0"
PICKER_NAMESPACE = "segment-jobs"
# Legend template of the memory and CPU panels.
PANEL_LEGEND = "{{pod}} ({{container}})"
MAIN = "main"


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def _range():
    return to_micros(RANGE_START), to_micros(RANGE_END)


def _t(df: DataFrame, col: str = "t_us", name: str = "t") -> DataFrame:
    return df.withColumn(name, from_micros(col)).drop(col)


# --- dashboard panels ------------------------------------------------------------


def select_pod_series(spark: SparkSession, tables_dir: str, namespace: str = PANEL_NAMESPACE,
                      pod: str = PANEL_POD) -> DataFrame:
    """One pod's main-container memory samples in the range, named by the panel legend."""
    start, end = _range()
    rows = S.select(_samples(spark, tables_dir), metric=S.MEMORY, namespace=namespace, pod=pod,
                    container=MAIN, start_us=start, end_us=end)
    return rows.select(legend(PANEL_LEGEND).alias("legend"), "ts", "value", "labels")


def list_namespaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Namespaces with main-container memory series (the namespace picker)."""
    return S.label_values(_samples(spark, tables_dir), "namespace", metric=S.MEMORY, container=MAIN)


def list_pods_in_namespace(spark: SparkSession, tables_dir: str, namespace: str = PICKER_NAMESPACE) -> DataFrame:
    """Pods of one namespace with main-container memory series (the pod picker)."""
    return S.label_values(_samples(spark, tables_dir), "pod", metric=S.MEMORY, container=MAIN, namespace=namespace)


def memory_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest memory sample of every main-container series at each 10 s grid time."""
    start, end = _range()
    rows = S.select(_samples(spark, tables_dir), metric=S.MEMORY, container=MAIN,
                    start_us=start - 30 * SECOND_US, end_us=end)
    prof = S.gauge_profile(S.keyed(rows), start, end)
    return S.named(_t(prof)).select("series", "namespace", "pod", "t", "value")


def _cpu_rates(spark: SparkSession, tables_dir: str, start: int, end: int) -> DataFrame:
    rows = S.select(_samples(spark, tables_dir), metric=S.CPU, container=MAIN,
                    start_us=start - 60 * SECOND_US, end_us=end)
    return S.counter_rate(S.keyed(rows), start, end)


def cpu_rate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second CPU rate of every main-container series over a sliding 30 s window."""
    start, end = _range()
    return S.named(_t(_cpu_rates(spark, tables_dir, start, end))).select("series", "namespace", "pod", "t", "rate")


def _peak_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    start, end = _range()
    rows = S.select(_samples(spark, tables_dir), metric=S.MEMORY, container=MAIN, start_us=start, end_us=end)
    return S.peak_gauge(S.keyed(rows), ["namespace", "pod"])


def peak_memory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak main-container memory per pod over the range, with its number of series."""
    return _peak_memory(spark, tables_dir).select("namespace", "pod", "peak_bytes", "series")


def _peak_cpu(spark: SparkSession, tables_dir: str) -> DataFrame:
    start, end = _range()
    return _cpu_rates(spark, tables_dir, start, end).groupBy("namespace", "pod").agg(
        F.max("rate").alias("peak_cores"))


def peak_cpu_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak 30 s CPU rate per pod over the range."""
    return _peak_cpu(spark, tables_dir)


def job_resource_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legend, peak memory, peak CPU and sample span of every main container."""
    start, end = _range()
    rows = S.select(_samples(spark, tables_dir), container=MAIN, start_us=start, end_us=end)
    rows = rows.where(F.col("metric").isin(S.MEMORY, S.CPU) & present(F.col("value")))
    # Sample span and memory peak come from one aggregate over one scan.
    per_pod = rows.groupBy("namespace", "pod").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max(F.when(F.col("metric") == S.MEMORY, F.col("value"))).alias("peak_memory_bytes"))
    cpu = _peak_cpu(spark, tables_dir).select("namespace", "pod", F.col("peak_cores").alias("peak_cpu_cores"))
    out = per_pod.join(cpu, ["namespace", "pod"], "left")
    return out.select("namespace", "pod", F.concat(F.col("pod"), F.lit(" (main)")).alias("legend"),
                      "peak_memory_bytes", "peak_cpu_cores", "first_ts", "last_ts")


def node_memory_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory held by all main containers of each node at every minute."""
    start, end = _range()
    rows = S.select(_samples(spark, tables_dir), metric=S.MEMORY, container=MAIN,
                    start_us=start - MINUTE_US, end_us=end)
    prof = S.gauge_profile(S.keyed(rows), start, end, step_us=MINUTE_US, lookback_us=MINUTE_US)
    agg = prof.groupBy("node", "t_us").agg(F.count(F.lit(1)).alias("series"), F.sum("value").alias("memory_bytes"))
    return _t(agg).select("node", "t", "series", "memory_bytes")


def rolling_day_node_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each node's highest memory and CPU use over the last 24 hours, at every minute."""
    start, end = _range()
    memory = node_memory_profile(spark, tables_dir).select("node", micros("t").alias("t_us"), F.col("memory_bytes").alias("peak_memory_bytes"))
    rates = _cpu_rates(spark, tables_dir, start, end).groupBy(entry_of(F.col("series"), "instance").alias("node"), "t_us")
    both = memory.unionByName(rates.agg(F.sum("rate").alias("peak_cpu_cores")), allowMissingColumns=True)
    peaks = W.rolling_peaks(both, ["node"], ["peak_memory_bytes", "peak_cpu_cores"], DAY_US)
    return _t(peaks.where(in_range(F.col("t_us"), start, end))).select("node", "t", "peak_memory_bytes", "peak_cpu_cores")


def cpu_busy_periods(spark: SparkSession, tables_dir: str, cores: float = 1.0) -> DataFrame:
    """Periods in which a main container used more than one core, with breaks of up to a minute."""
    rates = _cpu_rates(spark, tables_dir, *_range())
    return S.named(W.busy_periods(rates, cores, MINUTE_US, ["series", "namespace", "pod"]))


def approx_series_per_day_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct series of every span of days, from one stored sketch per day."""
    return S.series_per_span(stored(S.daily_series_sketches(_samples(spark, tables_dir)), "series-sketches"))


def downsample_memory_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per memory series and minute: min, max, mean and count of its samples."""
    rows = S.select(_samples(spark, tables_dir), metric=S.MEMORY)
    return S.downsample(S.keyed(rows))


# --- counters and scrapes ---------------------------------------------------------


def counter_resets_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples and counter resets of every CPU series."""
    rows = S.select(_samples(spark, tables_dir), metric=S.CPU)
    resets = S.reset_counts(S.keyed(rows))
    return S.named(resets).select("series", "namespace", "pod", "container", "samples", "resets")


def cpu_seconds_per_pod(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total CPU seconds of each pod's main container, across counter resets."""
    rows = S.select(_samples(spark, tables_dir), metric=S.CPU, container=MAIN)
    return S.counter_total(S.keyed(rows), ["namespace", "pod"]).select(
        "namespace", "pod", F.col("total").alias("cpu_seconds"))


def daily_usage_per_namespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU hours and memory GiB-hours of each namespace's main containers per day, to share out the cluster's cost."""
    rows = S.select(_samples(spark, tables_dir), container=MAIN).where(F.col("metric").isin(S.MEMORY, S.CPU))
    return S.daily_usage(S.keyed(rows))


def scrape_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missed scrapes: gaps over 15 s between consecutive scrape times of a series."""
    return S.named(S.scrape_gaps(S.keyed(_samples(spark, tables_dir), valid_only=False)))


def late_sample_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late samples reach the store, per pod."""
    return S.late_report(_samples(spark, tables_dir)).select(
        "namespace", "pod", "rows", "late_rows", "max_delay_seconds", "late_share")


def conflicting_duplicate_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series and times delivered with two or more different values."""
    return S.conflicting_duplicates(_samples(spark, tables_dir))


def series_cardinality_per_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct series, pods and containers per metric and namespace."""
    return S.cardinality(_samples(spark, tables_dir))


def approx_series_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct series per metric and namespace (HyperLogLog++, 1% error)."""
    return S.approx_cardinality(_samples(spark, tables_dir))


def retain_recent_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples inside the 14-day retention period before the given time."""
    return S.retain(_samples(spark, tables_dir), to_micros(RETENTION_AS_OF), RETENTION_DAYS * DAY_US)


# --- scrape targets --------------------------------------------------------------


def relabel_scrape_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final label set of every discovered node target after relabelling."""
    targets = read_table(spark, tables_dir, "scrape_targets")
    out = relabel.apply_rules(targets, relabel.NODE_TARGET_RULES, source="meta_labels", target="final")
    return out.select("node_name", "discovered_at", F.explode("final").alias("label", "value"))


def peak_memory_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak main-container memory and pods per availability zone of the nodes."""
    targets = read_table(spark, tables_dir, "scrape_targets")
    zones = relabel.node_zones(targets)
    rows = S.select(_samples(spark, tables_dir), metric=S.MEMORY, container=MAIN)
    rows = rows.where(present(F.col("value")))
    per_pod = rows.groupBy("namespace", "pod", F.col("labels").getItem("instance").alias("node")).agg(
        F.max("value").alias("peak"))
    joined = per_pod.join(zones, per_pod["node"] == zones["node_name"], "left")
    return joined.groupBy("zone").agg(F.max("peak").alias("peak_bytes"),
                                      F.count_distinct("namespace", "pod").alias("pods"))


# --- the sample store ------------------------------------------------------------


def _store_tables(spark: SparkSession) -> tuple[str, str]:
    """A fresh catalog database below the checkpoint folder for one run of the store jobs."""
    location = fresh_path(spark, "sample_store")
    database = "larder_" + location.rsplit("-", 1)[-1]
    store.ensure_database(spark, database, location)
    return f"{database}.samples", f"{database}.quarantine"


def ingest_metric_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, deduplicated samples written to a store partitioned by day, read back."""
    table, quarantine = _store_tables(spark)
    store.ingest(_samples(spark, tables_dir), table, quarantine)
    return spark.table(table).select(*store.STORE_COLUMNS)


def enforce_sample_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the store, drop its whole expired days, and return the rows left."""
    table, quarantine = _store_tables(spark)
    store.ingest(_samples(spark, tables_dir), table, quarantine)
    store.drop_expired_days(spark, table, to_micros(RETENTION_AS_OF), RETENTION_DAYS * DAY_US)
    return spark.table(table).select(*store.STORE_COLUMNS)
