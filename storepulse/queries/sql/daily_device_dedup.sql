-- uses: log_messages
SELECT log_date, mid, first(uid ORDER BY ts, message_id) AS uid, min(ts) AS ts
FROM log_messages
WHERE topic = 'topic_startup'
GROUP BY log_date, mid
