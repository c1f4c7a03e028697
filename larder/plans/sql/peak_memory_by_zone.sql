-- Peak main-container memory and pods per availability zone of the relabelled node targets.
WITH t AS (
  SELECT node_name, discovered_at, map_entries(meta_labels) AS e FROM scrape_targets
), r1 AS (
  SELECT node_name, discovered_at, e,
         list_transform(list_filter(e, lambda x: regexp_full_match(x.key, '__meta_kubernetes_node_label_(.+)')),
                        lambda x: {'key': regexp_extract(x.key, '^__meta_kubernetes_node_label_(.+)$', 1),
                                   'value': x.value}) AS copies
  FROM t
), r2 AS (
  SELECT node_name, discovered_at,
         list_concat(list_filter(e, lambda x: NOT list_contains(list_transform(copies, lambda y: y.key), x.key)),
                     copies) AS e
  FROM r1
), r3 AS (
  SELECT node_name, discovered_at,
         list_concat(list_filter(e, lambda x: x.key <> '__address__'),
                     [{'key': '__address__', 'value': 'kubernetes.default.svc:443'}]) AS e
  FROM r2
), r4 AS (
  SELECT node_name, discovered_at,
         list_filter(e, lambda x: x.key = '__meta_kubernetes_node_name')[1].value AS node_label, e
  FROM r3
), relabelled AS (
  SELECT node_name, discovered_at,
         CASE WHEN regexp_full_match(coalesce(node_label, ''), '(.+)')
              THEN list_concat(list_filter(e, lambda x: x.key <> '__metrics_path__'),
                               [{'key': '__metrics_path__',
                                 'value': '/api/v1/nodes/' || node_label || '/proxy/metrics/cadvisor'}])
              ELSE e END AS e
  FROM r4
), zones AS (
  SELECT node_name, zone FROM (
    SELECT node_name, list_filter(e, lambda x: x.key = 'topology_kubernetes_io_zone')[1].value AS zone,
           row_number() OVER (PARTITION BY node_name ORDER BY discovered_at DESC, zone DESC NULLS LAST) AS rn
    FROM relabelled
  ) WHERE rn = 1
), per_pod AS (
  SELECT namespace, pod, labels['instance'] AS node, max(value) AS peak
  FROM metric_samples
  WHERE metric = 'container_memory_working_set_bytes' AND container = 'main'
    AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY namespace, pod, node
)
SELECT z.zone, max(p.peak) AS peak_bytes, count(DISTINCT (p.namespace, p.pod)) AS pods
FROM per_pod p LEFT JOIN zones z ON z.node_name = p.node
GROUP BY z.zone
