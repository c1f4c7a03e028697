-- Samples after the start of the 14-day retention period before 2026-02-23T00:00Z.
SELECT * FROM metric_samples WHERE ts > TIMESTAMPTZ '2026-02-09 00:00:00+00'
