-- uses: readable_requests
SELECT request_id, CASE doc ->> 'logType'
    WHEN 'event' THEN 'topic_event' WHEN 'startup' THEN 'topic_startup' ELSE coalesce(text_topic, 'quarantine')
END AS topic
FROM raw_logs
LEFT JOIN readable_requests USING (request_id)
