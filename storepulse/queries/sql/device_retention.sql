-- uses: daily_actives, launch_days
SELECT c.log_date AS cohort_date, c.channel, (d.day - c.day)::INT AS day_offset, count(*) AS cohort_size,
    count(back.mid) AS retained, count(back.mid) / count(*) AS retention
FROM daily_actives c
JOIN launch_days d ON d.day >= c.day
LEFT JOIN daily_actives back ON back.mid = c.mid AND back.day = d.day
WHERE c.is_new
GROUP BY ALL
