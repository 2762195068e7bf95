-- uses: stored_events, alerting_windows, stored_orders, typed_orders
SELECT id AS order_id, user_id, first(mid ORDER BY window_end DESC, mid) AS mid, max(window_end) AS window_end,
    count(DISTINCT mid) AS alert_devices, total AS total_amount
FROM typed_orders
JOIN (SELECT mid, window_end, unnest(uids) AS user_id FROM alerting_windows) USING (user_id)
WHERE window_end BETWEEN created - 86400000 AND created
GROUP BY id, user_id, total
