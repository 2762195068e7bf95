-- uses: daily_actives
SELECT log_date, count(*) AS devices FROM daily_actives WHERE is_new GROUP BY ALL
