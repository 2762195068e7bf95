-- Stored launches that name a device, each once.
SELECT DISTINCT *, epoch_ms(ts)::DATE AS day, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date,
    strftime(epoch_ms(ts), '%H') AS log_hour
FROM startup_logs
WHERE mid IS NOT NULL
