-- Devices by date and hour of first launch.
-- uses: daily_actives
SELECT day, log_hour, count(*) AS devices FROM daily_actives GROUP BY ALL
