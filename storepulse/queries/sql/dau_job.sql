-- uses: log_messages
SELECT log_date, mid, uid, app_id, area, os, channel, log_type, app_version, ts, log_hour
FROM log_messages
WHERE topic = 'topic_startup'
QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, message_id) = 1
