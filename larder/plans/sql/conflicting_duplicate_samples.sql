-- Series and times delivered with two or more distinct valid values.
WITH s AS (
  SELECT metric || '{' || array_to_string(list_transform(list_sort(list_concat(
           [{'key': 'namespace', 'value': namespace}, {'key': 'pod', 'value': pod},
            {'key': 'container', 'value': container}],
           list_filter(map_entries(labels),
                       lambda e: e.value <> '' AND e.key NOT IN ('namespace', 'pod', 'container')))),
         lambda e: e.key || '="' || e.value || '"'), ',') || '}' AS series, ts, CASE WHEN value IS NOT NULL AND NOT isnan(value) THEN value END AS v
  FROM metric_samples
)
SELECT series, ts, count(*) AS rows, count(DISTINCT v) AS distinct_values, min(v) AS min_value, max(v) AS max_value
FROM s GROUP BY series, ts HAVING count(DISTINCT v) >= 2
