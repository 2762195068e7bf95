-- uses: hourly_actives
SELECT day::VARCHAR AS log_date, log_hour, devices FROM hourly_actives
