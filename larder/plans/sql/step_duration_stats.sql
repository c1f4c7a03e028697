-- Duration statistics of finished workflow step pods per step and phase.
SELECT step, phase, count(*) AS pods,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS avg_seconds,
       min((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS min_seconds,
       max((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS max_seconds
FROM pod_runs WHERE kind = 'workflow-step' AND finished_at IS NOT NULL
GROUP BY step, phase
