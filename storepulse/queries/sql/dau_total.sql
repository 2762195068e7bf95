-- uses: launches
SELECT log_date, count(DISTINCT mid) AS devices FROM launches GROUP BY ALL
