-- uses: daily_actives, launch_days
WITH devices AS (
    SELECT d.day, mid, bool_or(a.day = d.day) AS active, d.day - max(a.day) FILTER (a.day < d.day) AS away
    FROM launch_days d
    JOIN daily_actives a ON a.day <= d.day
    GROUP BY d.day, mid
)
SELECT day::VARCHAR AS log_date, count(*) FILTER (active AND away IS NULL) AS new_devices,
    count(*) FILTER (active AND away <= 7) AS continuing_devices,
    count(*) FILTER (active AND away > 7) AS returning_devices,
    count(*) FILTER (NOT active AND away = 7) AS lapsed_devices
FROM devices
GROUP BY ALL
