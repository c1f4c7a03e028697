-- Highest memory and CPU use of each node in the 24 hours up to every minute.
WITH s AS (
  SELECT metric || '{' || array_to_string(list_transform(list_sort(list_concat(
           [{'key': 'namespace', 'value': namespace}, {'key': 'pod', 'value': pod},
            {'key': 'container', 'value': container}],
           list_filter(map_entries(labels),
                       lambda e: e.value <> '' AND e.key NOT IN ('namespace', 'pod', 'container')))),
         lambda e: e.key || '="' || e.value || '"'), ',') || '}' AS series, labels['instance'] AS node, epoch_us(ts) AS ts_us, value
  FROM metric_samples
  WHERE metric = 'container_memory_working_set_bytes' AND container = 'main'
    AND value IS NOT NULL AND NOT isnan(value)
), d AS (
  SELECT series, node, ts_us, max(value) AS value FROM s GROUP BY series, node, ts_us
), grid AS (
  SELECT unnest(generate_series(epoch_us(TIMESTAMPTZ '2026-02-02 00:01:00+00'),
                                epoch_us(TIMESTAMPTZ '2026-02-23 00:00:00+00'), 60000000)) AS t_us
), latest AS (
  SELECT series, node, t_us, arg_max(value, ts_us) AS value
  FROM d JOIN grid ON d.ts_us > grid.t_us - 60000000 AND d.ts_us <= grid.t_us
  GROUP BY series, node, t_us
),
cpu_s AS (
  SELECT metric || '{' || array_to_string(list_transform(list_sort(list_concat(
           [{'key': 'namespace', 'value': namespace}, {'key': 'pod', 'value': pod},
            {'key': 'container', 'value': container}],
           list_filter(map_entries(labels),
                       lambda e: e.value <> '' AND e.key NOT IN ('namespace', 'pod', 'container')))),
         lambda e: e.key || '="' || e.value || '"'), ',') || '}' AS series, labels['instance'] AS node, epoch_us(ts) AS ts_us, value
  FROM metric_samples
  WHERE metric = 'container_cpu_usage_seconds_total' AND container = 'main'
    AND value IS NOT NULL AND NOT isnan(value)
), cpu_d AS (
  SELECT series, node, ts_us, max(value) AS v FROM cpu_s GROUP BY series, node, ts_us
), cpu_p AS (
  SELECT *, lag(ts_us) OVER w AS prev_ts, lag(v) OVER w AS prev_v
  FROM cpu_d WINDOW w AS (PARTITION BY series ORDER BY ts_us)
), cpu_pairs AS (
  SELECT series, node, ts_us, (ts_us - prev_ts) / 1e6 AS elapsed,
         CASE WHEN v < prev_v THEN v ELSE v - prev_v END AS increase
  FROM cpu_p WHERE prev_ts IS NOT NULL AND ts_us - prev_ts <= 30000000
), cpu_grid AS (
  SELECT unnest(generate_series(epoch_us(TIMESTAMPTZ '2026-02-02 00:00:10+00'),
                                epoch_us(TIMESTAMPTZ '2026-02-23 00:00:00+00'), 10000000)) AS t_us
), cpu AS (
  SELECT node, t_us, sum(rate) AS cores FROM (
    SELECT series, node, t_us, sum(increase) / sum(elapsed) AS rate
    FROM cpu_pairs JOIN cpu_grid ON cpu_pairs.ts_us > cpu_grid.t_us - 30000000 AND cpu_pairs.ts_us <= cpu_grid.t_us
    GROUP BY series, node, t_us) GROUP BY node, t_us
), both_uses AS (
  SELECT node, t_us, sum(value) AS bytes, NULL::DOUBLE AS cores, false AS wanted FROM latest GROUP BY node, t_us
  UNION ALL SELECT node, t_us, NULL, cores, false FROM cpu
  UNION ALL SELECT node, t_us, NULL, NULL, true FROM grid, (SELECT node FROM latest UNION SELECT node FROM cpu)
), peaks AS (
  SELECT node, t_us, wanted, max(bytes) OVER w AS bytes, max(cores) OVER w AS cores
  FROM both_uses WINDOW w AS (PARTITION BY node ORDER BY t_us RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
)
SELECT node, make_timestamp(t_us) AS t, bytes AS peak_memory_bytes, cores AS peak_cpu_cores
FROM peaks WHERE wanted AND (bytes IS NOT NULL OR cores IS NOT NULL)
