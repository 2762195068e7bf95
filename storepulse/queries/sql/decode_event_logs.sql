-- uses: log_messages
SELECT message_id, mid, uid, app_id, area, os, log_type, event_id, page_id, next_page_id, item_id, ts, log_date,
    log_hour
FROM log_messages
WHERE topic = 'topic_event'
