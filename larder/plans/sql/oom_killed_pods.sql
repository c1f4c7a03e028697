-- Pods killed for memory (exit code 137) with their peak memory and its ratio to the limit.
WITH mem AS (
  SELECT namespace, pod, max(value) AS peak_bytes, count(DISTINCT metric || '{' || array_to_string(list_transform(list_sort(list_concat(
             [{'key': 'namespace', 'value': namespace}, {'key': 'pod', 'value': pod},
              {'key': 'container', 'value': container}],
             list_filter(map_entries(labels),
                         lambda e: e.value <> '' AND e.key NOT IN ('namespace', 'pod', 'container')))),
           lambda e: e.key || '="' || e.value || '"'), ',') || '}') AS series
  FROM metric_samples
  WHERE metric = 'container_memory_working_set_bytes' AND container = 'main'
    AND ts > TIMESTAMPTZ '2026-02-02 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-02-23 00:00:00+00'
    AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY namespace, pod
)
SELECT p.namespace, p.pod, p.run_id, p.step, p.attempt, m.peak_bytes, p.memory_limit_bytes,
       m.peak_bytes / p.memory_limit_bytes AS ratio
FROM pod_runs p LEFT JOIN mem m ON m.namespace = p.namespace AND m.pod = p.pod
WHERE p.exit_code = 137
