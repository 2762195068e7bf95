-- The last alerting window of each device and minute.
-- uses: alerting_windows
SELECT *, window_end - 1 AS ts, mid || ':' || (ts // 60000) AS doc_id, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date
FROM alerting_windows
QUALIFY row_number() OVER (PARTITION BY mid, (window_end - 1) // 60000 ORDER BY window_end DESC) = 1
