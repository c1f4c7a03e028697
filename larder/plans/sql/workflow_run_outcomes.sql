-- Outcome, attempts, succeeded steps and time span of every workflow run.
SELECT run_id, max(run_name) AS run_name, max(namespace) AS namespace, count(*) AS attempts,
       count(DISTINCT CASE WHEN phase = 'Succeeded' THEN step END) AS steps_succeeded,
       min(started_at) AS started_at,
       CASE WHEN count(finished_at) = count(*) THEN max(finished_at) END AS finished_at,
       CASE WHEN count(*) FILTER (WHERE phase = 'Running') > 0 THEN 'Running'
            WHEN count(DISTINCT CASE WHEN phase = 'Succeeded' THEN step END) = 4 THEN 'Succeeded'
            ELSE 'Failed' END AS outcome
FROM pod_runs WHERE run_id IS NOT NULL GROUP BY run_id
