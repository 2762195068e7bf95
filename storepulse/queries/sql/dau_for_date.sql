-- uses: daily_actives
WITH hours AS (
    SELECT called, hour, count(mid) FILTER (day = called) AS today, count(mid) FILTER (day = called - 1) AS yesterday,
        count(mid) FILTER (day = called AND is_new) AS new_today
    FROM (SELECT unnest(['2024-02-15', '2024-03-01', '2024-03-15']::DATE[]) AS called)
    CROSS JOIN (SELECT range AS hour FROM range(24))
    LEFT JOIN daily_actives ON log_hour::INT = hour
    GROUP BY called, hour
)
SELECT called::VARCHAR AS report_date, (called - 1)::VARCHAR AS previous_date, sum(today)::BIGINT AS dau,
    sum(yesterday)::BIGINT AS previous_dau, sum(new_today)::BIGINT AS new_mid,
    list(today ORDER BY hour) AS today_hours, list(yesterday ORDER BY hour) AS yesterday_hours
FROM hours
GROUP BY called
