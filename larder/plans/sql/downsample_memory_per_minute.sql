-- One row per memory series and UTC minute: count, minimum, maximum and mean of its samples.
WITH s AS (
  SELECT metric || '{' || array_to_string(list_transform(list_sort(list_concat(
           [{'key': 'namespace', 'value': namespace}, {'key': 'pod', 'value': pod},
            {'key': 'container', 'value': container}],
           list_filter(map_entries(labels),
                       lambda e: e.value <> '' AND e.key NOT IN ('namespace', 'pod', 'container')))),
         lambda e: e.key || '="' || e.value || '"'), ',') || '}' AS series, namespace, pod, container, ts, value
  FROM metric_samples
  WHERE metric = 'container_memory_working_set_bytes' AND value IS NOT NULL AND NOT isnan(value)
), d AS (
  SELECT series, namespace, pod, container, ts, max(value) AS v FROM s GROUP BY series, namespace, pod, container, ts
)
SELECT series, namespace, pod, container,
       make_timestamp(epoch_us(ts) - epoch_us(ts) % 60000000) AS minute,
       count(*) AS samples, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value
FROM d GROUP BY series, namespace, pod, container, minute
