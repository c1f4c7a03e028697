-- Latest memory sample of every main-container series at each 10 s grid time,
-- by a range join of the samples against an explicit grid.
WITH s AS (
  SELECT metric || '{' || array_to_string(list_transform(list_sort(list_concat(
           [{'key': 'namespace', 'value': namespace}, {'key': 'pod', 'value': pod},
            {'key': 'container', 'value': container}],
           list_filter(map_entries(labels),
                       lambda e: e.value <> '' AND e.key NOT IN ('namespace', 'pod', 'container')))),
         lambda e: e.key || '="' || e.value || '"'), ',') || '}' AS series, namespace, pod, epoch_us(ts) AS ts_us, value
  FROM metric_samples
  WHERE metric = 'container_memory_working_set_bytes' AND container = 'main'
    AND value IS NOT NULL AND NOT isnan(value)
), d AS (
  SELECT series, namespace, pod, ts_us, max(value) AS value FROM s GROUP BY series, namespace, pod, ts_us
), grid AS (
  SELECT unnest(generate_series(epoch_us(TIMESTAMPTZ '2026-02-02 00:00:10+00'),
                                epoch_us(TIMESTAMPTZ '2026-02-23 00:00:00+00'), 10000000)) AS t_us
)
SELECT series, namespace, pod, make_timestamp(t_us) AS t, arg_max(value, ts_us) AS value
FROM d JOIN grid ON d.ts_us > grid.t_us - 30000000 AND d.ts_us <= grid.t_us
GROUP BY series, namespace, pod, t_us
