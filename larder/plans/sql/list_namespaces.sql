-- Namespaces with main-container memory series.
SELECT DISTINCT namespace FROM metric_samples
WHERE metric = 'container_memory_working_set_bytes' AND container = 'main'
