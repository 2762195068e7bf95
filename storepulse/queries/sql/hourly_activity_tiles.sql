-- uses: launches, daily_actives, launch_days, day_hours
WITH tiles AS (
    SELECT d.day::VARCHAR AS log_date, hour AS log_hour,
        (SELECT count(*) FROM launches l WHERE l.day = d.day AND l.log_hour = hour) AS launches,
        (SELECT count(DISTINCT mid) FROM launches l WHERE l.day = d.day AND l.log_hour = hour) AS active_devices,
        (SELECT count(*) FROM daily_actives l WHERE l.day = d.day AND l.log_hour = hour AND is_new) AS new_devices,
        (SELECT count(DISTINCT mid) FROM launches l WHERE l.day = d.day AND l.log_hour <= hour) AS cumulative_devices
    FROM launch_days d, day_hours
)
SELECT t.*, (t.launches - y.launches) / nullif(y.launches, 0) AS launches_change,
    (t.active_devices - y.active_devices) / nullif(y.active_devices, 0) AS active_change,
    (t.cumulative_devices - y.cumulative_devices) / nullif(y.cumulative_devices, 0) AS cumulative_change
FROM tiles t
LEFT JOIN tiles y ON y.log_date::DATE = t.log_date::DATE - 1 AND y.log_hour = t.log_hour
