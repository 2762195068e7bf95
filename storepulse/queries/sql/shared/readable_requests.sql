-- Requests whose payload is a JSON object, with their receipt time.
SELECT *, doc ->> 'mid' AS mid, epoch_us(received_at) // 1000 AS ts, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date,
    IF(contains(payload, 'event'), 'topic_event', 'topic_startup') AS text_topic
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS doc FROM raw_logs)
WHERE json_type(doc) = 'OBJECT'
