-- Legend, peak memory, peak CPU rate and sample span of every main container.
WITH s AS (
  SELECT metric || '{' || array_to_string(list_transform(list_sort(list_concat(
           [{'key': 'namespace', 'value': namespace}, {'key': 'pod', 'value': pod},
            {'key': 'container', 'value': container}],
           list_filter(map_entries(labels),
                       lambda e: e.value <> '' AND e.key NOT IN ('namespace', 'pod', 'container')))),
         lambda e: e.key || '="' || e.value || '"'), ',') || '}' AS series, namespace, pod, epoch_us(ts) AS ts_us, value
  FROM metric_samples
  WHERE metric = 'container_cpu_usage_seconds_total' AND container = 'main'
    AND value IS NOT NULL AND NOT isnan(value)
), d AS (
  SELECT series, namespace, pod, ts_us, max(value) AS v FROM s GROUP BY series, namespace, pod, ts_us
), p AS (
  SELECT *, lag(ts_us) OVER w AS prev_ts, lag(v) OVER w AS prev_v
  FROM d WINDOW w AS (PARTITION BY series ORDER BY ts_us)
), pairs AS (
  SELECT series, namespace, pod, ts_us, (ts_us - prev_ts) / 1e6 AS elapsed,
         CASE WHEN v < prev_v THEN v ELSE v - prev_v END AS increase
  FROM p WHERE prev_ts IS NOT NULL AND ts_us - prev_ts <= 30000000
), grid AS (
  SELECT unnest(generate_series(epoch_us(TIMESTAMPTZ '2026-02-02 00:00:10+00'),
                                epoch_us(TIMESTAMPTZ '2026-02-23 00:00:00+00'), 10000000)) AS t_us
), rates AS (
  SELECT series, namespace, pod, t_us, sum(increase) / sum(elapsed) AS rate
  FROM pairs JOIN grid ON pairs.ts_us > grid.t_us - 30000000 AND pairs.ts_us <= grid.t_us
  GROUP BY series, namespace, pod, t_us
), mem AS (
  SELECT namespace, pod, max(value) AS peak_bytes
  FROM metric_samples
  WHERE metric = 'container_memory_working_set_bytes' AND container = 'main'
    AND ts > TIMESTAMPTZ '2026-02-02 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-02-23 00:00:00+00'
    AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY namespace, pod
), cpu AS (
  SELECT namespace, pod, max(rate) AS peak_cores FROM rates GROUP BY namespace, pod
)
, span AS (
  SELECT namespace, pod, min(ts) AS first_ts, max(ts) AS last_ts
  FROM metric_samples
  WHERE container = 'main' AND metric IN ('container_memory_working_set_bytes', 'container_cpu_usage_seconds_total')
    AND ts > TIMESTAMPTZ '2026-02-02 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-02-23 00:00:00+00'
    AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY namespace, pod
)
SELECT s.namespace, s.pod, s.pod || ' (main)' AS legend, m.peak_bytes AS peak_memory_bytes,
       c.peak_cores AS peak_cpu_cores, s.first_ts, s.last_ts
FROM span s LEFT JOIN mem m ON m.namespace = s.namespace AND m.pod = s.pod
LEFT JOIN cpu c ON c.namespace = s.namespace AND c.pod = s.pod
