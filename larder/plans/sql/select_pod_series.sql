-- Main-container memory samples of the pod warehouse-db-0 in the dashboard range, with the panel legend.
SELECT pod || ' (' || container || ')' AS legend, ts, value, labels
FROM metric_samples
WHERE metric = 'container_memory_working_set_bytes' AND namespace = 'warehouse' AND pod = 'warehouse-db-0'
  AND container = 'main'
  AND ts > TIMESTAMPTZ '2026-02-02 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-02-23 00:00:00+00'
