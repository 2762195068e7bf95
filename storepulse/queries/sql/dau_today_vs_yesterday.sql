-- uses: hourly_actives
SELECT day::VARCHAR AS report_date, log_hour, coalesce(t.devices, 0) AS today, coalesce(y.devices, 0) AS yesterday
FROM hourly_actives t
FULL JOIN (SELECT * REPLACE (day + 1 AS day) FROM hourly_actives) y USING (day, log_hour)
