-- uses: log_messages
SELECT mid, log_date AS first_date, ts AS first_ts, channel, area, os
FROM log_messages
ANTI JOIN startup_logs USING (mid)
WHERE topic = 'topic_startup'
QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts, message_id) = 1
