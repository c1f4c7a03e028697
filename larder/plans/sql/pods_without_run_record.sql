-- Pods reporting samples without a row in the pod table.
SELECT m.namespace, m.pod, count(*) AS rows, min(m.ts) AS first_ts, max(m.ts) AS last_ts
FROM metric_samples m
WHERE NOT EXISTS (SELECT 1 FROM pod_runs p WHERE p.namespace = m.namespace AND p.pod = m.pod)
GROUP BY m.namespace, m.pod
