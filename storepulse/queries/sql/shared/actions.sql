-- Stored events, each once.
SELECT DISTINCT * FROM event_logs
