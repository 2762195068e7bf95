-- uses: stored_orders, typed_orders, day_hours
WITH dated AS (
    SELECT *, epoch_ms(created)::DATE AS day, create_time[12:13] AS hour FROM typed_orders WHERE created IS NOT NULL
), axis AS (
    SELECT * FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated),
        day_hours
)
SELECT a.day::VARCHAR AS create_date, a.hour AS create_hour, count(id) AS order_count,
    count(DISTINCT user_id) AS buyers,
    coalesce(sum(total), 0) AS amount,
    (SELECT coalesce(sum(total), 0) FROM dated o WHERE o.day = a.day AND o.hour <= a.hour) AS cumulative_amount,
    (SELECT coalesce(sum(total), 0) FROM dated o WHERE o.day = a.day - 1 AND o.hour = a.hour) AS yesterday_amount
FROM axis a
LEFT JOIN dated USING (day, hour)
GROUP BY a.day, a.hour
