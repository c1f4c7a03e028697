-- Pods of the namespace segment-jobs with main-container memory series.
SELECT DISTINCT pod FROM metric_samples
WHERE metric = 'container_memory_working_set_bytes' AND container = 'main' AND namespace = 'segment-jobs'
