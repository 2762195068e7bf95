-- uses: log_messages, daily_actives
SELECT log_date, mid, IF(old.ts IS NULL, 'inserted', 'replaced') AS action, arrived.ts, arrived.uid,
    old.ts AS previous_ts
FROM (
    SELECT * FROM log_messages
    WHERE topic = 'topic_startup'
    QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, message_id) = 1
) arrived
LEFT JOIN daily_actives old USING (log_date, mid)
WHERE old.ts IS NULL OR arrived.ts < old.ts
