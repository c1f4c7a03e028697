-- Total CPU seconds of each pod's main container, counting across counter resets.
WITH s AS (
  SELECT metric || '{' || array_to_string(list_transform(list_sort(list_concat(
           [{'key': 'namespace', 'value': namespace}, {'key': 'pod', 'value': pod},
            {'key': 'container', 'value': container}],
           list_filter(map_entries(labels),
                       lambda e: e.value <> '' AND e.key NOT IN ('namespace', 'pod', 'container')))),
         lambda e: e.key || '="' || e.value || '"'), ',') || '}' AS series, namespace, pod, ts, value
  FROM metric_samples
  WHERE metric = 'container_cpu_usage_seconds_total' AND container = 'main'
    AND value IS NOT NULL AND NOT isnan(value)
), d AS (
  SELECT series, namespace, pod, ts, max(value) AS v FROM s GROUP BY series, namespace, pod, ts
), p AS (
  SELECT *, lag(v) OVER (PARTITION BY series ORDER BY ts) AS prev_v FROM d
)
SELECT namespace, pod,
       sum(CASE WHEN prev_v IS NULL THEN 0.0 WHEN v < prev_v THEN v ELSE v - prev_v END) AS cpu_seconds
FROM p GROUP BY namespace, pod
