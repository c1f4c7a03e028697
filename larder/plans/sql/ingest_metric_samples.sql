-- Clean sample store rows: finite, non-negative values, one row per sample key with the largest value,
-- and the UTC day of the sample.
SELECT metric, namespace, pod, container, labels, ts, max(value) AS value,
       CAST(timezone('UTC', ts) AS DATE) AS day
FROM metric_samples
WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value) AND value >= 0
GROUP BY metric, namespace, pod, container, labels, ts
