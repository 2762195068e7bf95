-- uses: daily_actives, launch_days
SELECT day::VARCHAR AS report_date, id, name, (count(mid) FILTER (id = 'dau' OR is_new))::VARCHAR AS value
FROM launch_days LEFT JOIN daily_actives USING (day), (VALUES ('dau', '新增日活'), ('new_mid', '新增设备')) metrics(id, name)
GROUP BY ALL
