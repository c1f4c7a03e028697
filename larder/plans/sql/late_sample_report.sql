-- How late samples reach the store, per pod: rows, rows over 300 s late, largest delay, late share.
SELECT namespace, pod, count(*) AS rows,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 300) AS late_rows,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_seconds,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 300) / count(*) AS late_share
FROM metric_samples GROUP BY namespace, pod
