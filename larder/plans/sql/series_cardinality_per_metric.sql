-- Distinct series, pods and containers, and rows, per metric and namespace.
SELECT metric, namespace, count(DISTINCT metric || '{' || array_to_string(list_transform(list_sort(list_concat(
           [{'key': 'namespace', 'value': namespace}, {'key': 'pod', 'value': pod},
            {'key': 'container', 'value': container}],
           list_filter(map_entries(labels),
                       lambda e: e.value <> '' AND e.key NOT IN ('namespace', 'pod', 'container')))),
         lambda e: e.key || '="' || e.value || '"'), ',') || '}') AS series, count(DISTINCT pod) AS pods,
       count(DISTINCT container) AS containers, count(*) AS rows
FROM metric_samples GROUP BY metric, namespace
