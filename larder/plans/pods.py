"""Named jobs over ``pod_runs``, alone or with the per-pod peaks of the samples.

Peaks are computed per pod first (partial aggregation over the samples), so
every join here is between per-pod tables: small next to the samples, and
left to adaptive execution to broadcast when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.timegrid import SECOND_US, micros, to_micros
from larder.operators.windows import load_during, overlapping
from larder.plans import monitoring
from larder.session import read_table

WORKFLOW_STEP = "workflow-step"
STEPS_PER_RUN = 4
POD_KEY = ["namespace", "pod"]


def _pods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pod_runs")


def _seconds(end: str, start: str):
    return (micros(end) - micros(start)) / F.lit(float(SECOND_US))


def step_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pods and duration statistics of finished workflow step pods per step and phase."""
    pods = _pods(spark, tables_dir).where((F.col("kind") == WORKFLOW_STEP) & F.col("finished_at").isNotNull())
    d = _seconds("finished_at", "started_at")
    return pods.groupBy("step", "phase").agg(
        F.count(F.lit(1)).alias("pods"), F.avg(d).alias("avg_seconds"),
        F.min(d).alias("min_seconds"), F.max(d).alias("max_seconds"))


def node_load_during_pods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How loaded a node was while each pod ran on it, and how many other pods ran there meanwhile."""
    end = F.coalesce(micros("finished_at"), F.lit(to_micros(monitoring.RANGE_END)))
    runs = _pods(spark, tables_dir).where(F.col("node").isNotNull()).select(
        "namespace", "pod", "node", micros("started_at").alias("start_us"), end.alias("end_us"))
    profile = monitoring.node_memory_profile(spark, tables_dir).withColumn("t_us", micros("t"))
    loads = load_during(runs, profile, "pod", "node", "memory_bytes")
    return loads.join(overlapping(runs, "pod", "node"), "pod").select(
        "namespace", "pod", "node", F.col("rows").alias("minutes"), F.col("mean").alias("avg_memory_bytes"),
        F.col("peak").alias("max_memory_bytes"), F.col("others").alias("other_pods"))


def workflow_run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every workflow run got, its attempts, its time span and its outcome."""
    pods = _pods(spark, tables_dir).where(F.col("run_id").isNotNull())
    agg = pods.groupBy("run_id").agg(
        F.max("run_name").alias("run_name"),
        F.max("namespace").alias("namespace"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct(F.when(F.col("phase") == "Succeeded", F.col("step"))).alias("steps_succeeded"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("_last"),
        F.count("finished_at").alias("_finished"),
        F.count_if(F.col("phase") == "Running").alias("_running"),
    )
    outcome = (F.when(F.col("_running") > 0, F.lit("Running"))
               .when(F.col("steps_succeeded") == STEPS_PER_RUN, F.lit("Succeeded"))
               .otherwise(F.lit("Failed")))
    finished = F.when(F.col("_finished") == F.col("attempts"), F.col("_last"))
    return agg.select("run_id", "run_name", "namespace", "attempts", "steps_succeeded", "started_at",
                      finished.alias("finished_at"), outcome.alias("outcome"))


def _step_pods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pods(spark, tables_dir).where(F.col("kind") == WORKFLOW_STEP)


def peak_usage_per_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak memory and CPU of step pods, compared across steps."""
    pods = _step_pods(spark, tables_dir).select(*POD_KEY, "step")
    mem = monitoring.peak_memory(spark, tables_dir).select(*POD_KEY, "peak_bytes")
    cpu = monitoring.peak_cpu_rate(spark, tables_dir).select(*POD_KEY, "peak_cores")
    joined = pods.join(mem, POD_KEY, "inner").join(cpu, POD_KEY, "left")
    return joined.groupBy("step").agg(
        F.count(F.lit(1)).alias("pods"),
        F.max("peak_bytes").alias("max_memory_bytes"), F.avg("peak_bytes").alias("avg_memory_bytes"),
        F.max("peak_cores").alias("max_cpu_cores"), F.avg("peak_cores").alias("avg_cpu_cores"))


def memory_limit_headroom(spark: SparkSession, tables_dir: str, threshold: float = 0.9) -> DataFrame:
    """Pods whose peak memory reached ``threshold`` of their limit or went beyond it."""
    pods = _pods(spark, tables_dir).where(F.col("memory_limit_bytes").isNotNull())
    mem = monitoring.peak_memory(spark, tables_dir).select(*POD_KEY, "peak_bytes")
    joined = pods.join(mem, POD_KEY, "inner")
    ratio = F.try_divide("peak_bytes", F.col("memory_limit_bytes").cast("double"))
    return joined.select(*POD_KEY, "step", "phase", "exit_code", "peak_bytes", "memory_limit_bytes",
                         ratio.alias("ratio")).where(F.col("ratio") >= F.lit(threshold))


def cpu_limit_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of its CPU limit each pod used at its peak rate."""
    pods = _pods(spark, tables_dir).where(F.col("cpu_limit").isNotNull())
    cpu = monitoring.peak_cpu_rate(spark, tables_dir).select(*POD_KEY, "peak_cores")
    joined = pods.join(cpu, POD_KEY, "inner")
    return joined.select(*POD_KEY, "step", "peak_cores", "cpu_limit",
                         F.try_divide("peak_cores", "cpu_limit").alias("utilisation"))


def approx_memory_quantiles_per_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of pod peak memory per step (1% rank error)."""
    pods = _step_pods(spark, tables_dir).select(*POD_KEY, "step")
    mem = monitoring.peak_memory(spark, tables_dir).select(*POD_KEY, "peak_bytes")
    joined = pods.join(mem, POD_KEY, "inner")
    qs = (0.5, 0.95, 0.99)
    accuracy = 1000
    pct = F.percentile_approx("peak_bytes", F.array(*[F.lit(q) for q in qs]), accuracy)
    per_step = joined.groupBy("step").agg(pct.alias("p"))
    structs = [F.struct(F.lit(q).alias("q"), F.col("p")[i].alias("value")) for i, q in enumerate(qs)]
    return per_step.select("step", F.inline(F.array(*structs)))


def memory_request_fit(spark: SparkSession, tables_dir: str, q: float = 0.95) -> DataFrame:
    """Per workflow step: the memory request against the ``q`` quantile of its pods' peaks.

    ``request_bytes`` is the largest request among the step's pods,
    ``quantile_peak_bytes`` the ``q`` quantile of their peak memory (0.1%
    rank error), and ``pods_over_request`` the pods whose peak exceeded their
    own request, to show where requests are set too low for the scheduler.
    """
    pods = _step_pods(spark, tables_dir).select(*POD_KEY, "step", "memory_request_bytes")
    mem = monitoring.peak_memory(spark, tables_dir).select(*POD_KEY, "peak_bytes")
    joined = pods.join(mem, POD_KEY, "inner")
    over = F.col("memory_request_bytes").isNotNull() & (F.col("peak_bytes") > F.col("memory_request_bytes"))
    return joined.groupBy("step").agg(
        F.count(F.lit(1)).alias("pods"),
        F.max("memory_request_bytes").alias("request_bytes"),
        F.percentile_approx("peak_bytes", F.lit(q), 10_000).alias("quantile_peak_bytes"),
        F.count_if(over).alias("pods_over_request"),
    )


def cpu_seconds_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU seconds each workflow run consumed: its pods' main-container totals, summed.

    The samples are reduced to one total per pod before the join with the
    pod table, so the join is between two per-pod tables.
    """
    runs = _pods(spark, tables_dir).where(F.col("run_id").isNotNull()).select(*POD_KEY, "run_id", "run_name")
    per_pod = monitoring.cpu_seconds_per_pod(spark, tables_dir)
    joined = runs.join(per_pod, POD_KEY, "inner")
    return joined.groupBy("run_id").agg(
        F.max("run_name").alias("run_name"), F.count(F.lit(1)).alias("pods"),
        F.sum("cpu_seconds").alias("cpu_seconds"))


def oom_killed_pods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pods killed for memory (exit code 137), with their peak memory against their limit."""
    killed = _pods(spark, tables_dir).where(F.col("exit_code") == 137)
    mem = monitoring.peak_memory(spark, tables_dir).select(*POD_KEY, "peak_bytes")
    joined = killed.join(mem, POD_KEY, "left")
    ratio = F.try_divide("peak_bytes", F.col("memory_limit_bytes").cast("double"))
    return joined.select(*POD_KEY, "run_id", "step", "attempt", "peak_bytes", "memory_limit_bytes",
                         ratio.alias("ratio"))


def pods_without_run_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pods reporting samples that have no row in the pod table.

    Samples are reduced to one row per pod before the anti join.
    """
    samples = read_table(spark, tables_dir, "metric_samples")
    per_pod = samples.groupBy(*POD_KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    known = _pods(spark, tables_dir).select(*POD_KEY)
    return per_pod.join(known, POD_KEY, "left_anti")
