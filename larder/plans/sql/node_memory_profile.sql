-- Memory of all main containers per node at every minute: each series' latest sample in (t - 60 s, t].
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
)
SELECT node, make_timestamp(t_us) AS t, count(*) AS series, sum(value) AS memory_bytes
FROM latest GROUP BY node, t_us
