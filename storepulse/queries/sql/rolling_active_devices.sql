-- uses: launches, launch_days
SELECT d.day::VARCHAR AS log_date, count(DISTINCT mid) FILTER (l.day = d.day) AS dau,
    count(DISTINCT mid) FILTER (l.day > d.day - 7) AS wau, count(DISTINCT mid) AS mau,
    count(DISTINCT uid) FILTER (l.day > d.day - 7) AS weekly_accounts, dau / nullif(mau, 0) AS stickiness
FROM launch_days d
LEFT JOIN launches l ON l.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day
