-- uses: launches, log_messages
WITH firsts AS (
    SELECT mid, log_date, arg_min(log_hour, ts) AS log_hour, min(ts) = min(min(ts)) OVER (PARTITION BY mid) AS is_new
    FROM (
        SELECT mid, ts, log_date, log_hour FROM launches
        UNION ALL
        SELECT mid, ts, log_date, log_hour FROM log_messages WHERE topic = 'topic_startup'
    )
    GROUP BY mid, log_date
)
SELECT log_date, log_hour, count(*) AS hour_dau, count(*) FILTER (is_new) AS hour_new_mid,
    (sum(hour_dau) OVER (PARTITION BY log_date))::BIGINT AS dau,
    (sum(hour_new_mid) OVER (PARTITION BY log_date))::BIGINT AS new_mid
FROM firsts
GROUP BY log_date, log_hour
