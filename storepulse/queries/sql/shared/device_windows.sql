-- What each device did in each of its five-minute windows.
SELECT mid, (ts // 6000 + step) * 6000 AS window_end,
    coalesce(list_sort(list(DISTINCT uid) FILTER (event_id = 'coupon' AND uid IS NOT NULL)), []) AS uids,
    coalesce(list_sort(list(DISTINCT item_id) FILTER (event_id = 'coupon' AND item_id IS NOT NULL)), []) AS item_ids,
    count(*) AS event_count, count(*) FILTER (event_id = 'clickItem') AS click_count
FROM rule_events, range(1, 51) AS steps(step)
GROUP BY ALL
