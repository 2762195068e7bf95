-- The windows that break the coupon rule, with their events in order.
-- uses: device_windows
SELECT w.*, list(e.event_id ORDER BY e.ts, e.event_id) AS events
FROM device_windows w
JOIN rule_events e ON e.mid = w.mid AND e.ts >= window_end - 300000 AND e.ts < window_end
WHERE len(uids) >= 3 AND click_count = 0 AND e.event_id IS NOT NULL
GROUP BY ALL
