-- The clean sample store after dropping every UTC day whose samples all lie at or before
-- 2026-02-09T00:00Z (14 days before 2026-02-23T00:00Z).
WITH clean AS (
  SELECT metric, namespace, pod, container, labels, ts, max(value) AS value,
         CAST(timezone('UTC', ts) AS DATE) AS day
  FROM metric_samples
  WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value) AND value >= 0
  GROUP BY metric, namespace, pod, container, labels, ts
), kept_days AS (
  SELECT day FROM clean GROUP BY day HAVING max(ts) > TIMESTAMPTZ '2026-02-09 00:00:00+00'
)
SELECT clean.* FROM clean JOIN kept_days USING (day)
