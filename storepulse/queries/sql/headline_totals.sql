-- uses: daily_actives, launch_days
SELECT day::VARCHAR AS report_date, printf(
    '[{"id":"dau","name":"新增日活","value":"%d"},{"id":"new_mid","name":"新增设备","value":"%d"}]',
    count(mid), count(mid) FILTER (is_new)
) AS response
FROM launch_days
LEFT JOIN daily_actives USING (day)
GROUP BY day
