-- uses: hourly_actives, launch_days
WITH charts AS (
    SELECT day, sum(devices)::BIGINT AS total,
        string_agg('"' || log_hour || '":' || devices, ',' ORDER BY log_hour) AS hours
    FROM hourly_actives
    GROUP BY ALL
)
SELECT d.day::VARCHAR AS report_date, coalesce(t.total, 0) AS today_total, coalesce(y.total, 0) AS yesterday_total,
    concat('{"today":{', t.hours, '},"yesterday":{', y.hours, '}}') AS response
FROM (SELECT day FROM launch_days UNION SELECT day + 1 FROM launch_days) d
LEFT JOIN charts t ON t.day = d.day
LEFT JOIN charts y ON y.day = d.day - 1
