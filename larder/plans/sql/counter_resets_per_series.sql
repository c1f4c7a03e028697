-- Samples and counter resets (a value below the previous sample's) of every CPU series.
WITH s AS (
  SELECT metric || '{' || array_to_string(list_transform(list_sort(list_concat(
           [{'key': 'namespace', 'value': namespace}, {'key': 'pod', 'value': pod},
            {'key': 'container', 'value': container}],
           list_filter(map_entries(labels),
                       lambda e: e.value <> '' AND e.key NOT IN ('namespace', 'pod', 'container')))),
         lambda e: e.key || '="' || e.value || '"'), ',') || '}' AS series, namespace, pod, container, ts, value
  FROM metric_samples
  WHERE metric = 'container_cpu_usage_seconds_total' AND value IS NOT NULL AND NOT isnan(value)
), d AS (
  SELECT series, namespace, pod, container, ts, max(value) AS v FROM s GROUP BY series, namespace, pod, container, ts
), p AS (
  SELECT *, lag(v) OVER (PARTITION BY series ORDER BY ts) AS prev_v FROM d
)
SELECT series, namespace, pod, container, count(*) AS samples, count(*) FILTER (WHERE v < prev_v) AS resets
FROM p GROUP BY series, namespace, pod, container
