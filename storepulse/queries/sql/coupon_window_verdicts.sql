-- uses: stored_events, device_windows
SELECT mid, window_end, len(uids) AS accounts, len(item_ids) AS coupon_items, event_count, click_count,
    click_count = 0 AS alert
FROM device_windows
WHERE len(uids) >= 3
