-- The usable messages of the two log topics, decoded.
-- uses: checked_messages
SELECT message_id, topic, payload, broker_ts, ts,
    doc ->> 'mid' AS mid, doc ->> 'uid' AS uid, doc ->> 'appId' AS app_id, doc ->> 'area' AS area, doc ->> 'os' AS os,
    doc ->> 'logType' AS log_type, doc ->> 'channel' AS channel, doc ->> 'version' AS app_version,
    doc ->> 'eventId' AS event_id, doc ->> 'pageId' AS page_id, doc ->> 'nextPageId' AS next_page_id,
    doc ->> 'itemId' AS item_id,
    strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour
FROM checked_messages
WHERE reason IS NULL AND topic IN ('topic_startup', 'topic_event')
