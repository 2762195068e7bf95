-- uses: stored_orders, typed_orders
SELECT channel, strftime(epoch_ms(ts), '%Y-%m-%d') AS cohort_date, count(DISTINCT uid) AS accounts,
    count(DISTINCT user_id) AS buyers, count(id) AS order_count, coalesce(sum(total), 0) AS revenue,
    count(DISTINCT user_id) / count(DISTINCT uid) AS conversion
FROM (SELECT * FROM startup_logs WHERE uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts, log_id) = 1)
LEFT JOIN typed_orders ON user_id = uid AND created >= ts AND created < ts + 168 * 3600000
GROUP BY ALL
