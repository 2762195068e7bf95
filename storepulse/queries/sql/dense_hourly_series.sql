-- uses: hourly_actives, day_hours
SELECT a.day::VARCHAR AS report_date, a.hour AS log_hour, coalesce(t.devices, 0) AS today,
    coalesce(y.devices, 0) AS yesterday
FROM (SELECT DISTINCT day, hour FROM hourly_actives, day_hours) a
LEFT JOIN hourly_actives t ON t.day = a.day AND t.log_hour = a.hour
LEFT JOIN hourly_actives y ON y.day = a.day - 1 AND y.log_hour = a.hour
