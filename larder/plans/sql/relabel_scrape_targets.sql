-- Final label set of every node target after the scrape configuration's relabelling rules.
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
)
SELECT node_name, discovered_at, x.key AS label, x.value AS value
FROM (SELECT node_name, discovered_at, unnest(e) AS x FROM relabelled)
