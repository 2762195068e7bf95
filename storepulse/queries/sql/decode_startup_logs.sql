-- uses: log_messages
SELECT message_id, mid, uid, app_id, area, os, log_type, channel, app_version, ts, log_date, log_hour
FROM log_messages
WHERE topic = 'topic_startup'
