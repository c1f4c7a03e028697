-- CPU hours and memory GiB-hours of main containers per namespace and UTC day of the later sample of each pair.
WITH s AS (
  SELECT metric || '{' || array_to_string(list_transform(list_sort(list_concat(
           [{'key': 'namespace', 'value': namespace}, {'key': 'pod', 'value': pod},
            {'key': 'container', 'value': container}],
           list_filter(map_entries(labels),
                       lambda e: e.value <> '' AND e.key NOT IN ('namespace', 'pod', 'container')))),
         lambda e: e.key || '="' || e.value || '"'), ',') || '}' AS series, metric, namespace, pod, ts, value
  FROM metric_samples
  WHERE metric IN ('container_cpu_usage_seconds_total', 'container_memory_working_set_bytes')
    AND container = 'main' AND value IS NOT NULL AND NOT isnan(value)
), d AS (
  SELECT series, metric, namespace, pod, ts, max(value) AS v FROM s GROUP BY ALL
), p AS (
  SELECT *, lag(v) OVER w AS prev_v, (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS secs
  FROM d WINDOW w AS (PARTITION BY series ORDER BY ts)
)
SELECT namespace, CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT pod) AS pods,
       coalesce(sum(CASE WHEN v < prev_v THEN v ELSE v - prev_v END)
                FILTER (metric = 'container_cpu_usage_seconds_total'), 0.0) / 3600 AS cpu_hours,
       coalesce(sum(prev_v * least(secs, 30.0))
                FILTER (metric = 'container_memory_working_set_bytes' AND prev_v IS NOT NULL), 0.0) / 1073741824 / 3600 AS memory_gib_hours
FROM p GROUP BY ALL
