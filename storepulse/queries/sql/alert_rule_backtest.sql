-- uses: stored_events
WITH placed AS (
    SELECT *, unnest(range(ts // 6000, ts // 6000 + minutes * 10)) AS slot
    FROM rule_events, (VALUES (1), (5), (15)) lengths(minutes)
    WHERE mid IN (SELECT mid FROM rule_events GROUP BY mid HAVING count(DISTINCT uid) > 1)
), quiet_windows AS (
    SELECT minutes, mid, count(DISTINCT uid) FILTER (event_id = 'coupon') AS accounts
    FROM placed
    GROUP BY minutes, mid, slot
    HAVING count(*) FILTER (event_id = 'clickItem') = 0
), peaks AS (
    SELECT minutes, mid, is_abuse, max(accounts) AS peak
    FROM quiet_windows LEFT JOIN device_reviews USING (mid) GROUP BY ALL
)
SELECT window_minutes, min_accounts, count(mid) AS flagged, count(*) FILTER (is_abuse) AS true_hits,
    count(*) FILTER (NOT is_abuse) AS false_hits,
        (SELECT count(*) FROM device_reviews WHERE is_abuse) - true_hits AS missed,
    true_hits / nullif(true_hits + false_hits, 0) AS hit_precision,
    true_hits / (SELECT nullif(count(*), 0) FROM device_reviews WHERE is_abuse) AS hit_recall
FROM (SELECT * FROM (VALUES (1), (5), (15)) lengths(window_minutes), (VALUES (2), (3), (4), (5)) bars(min_accounts))
LEFT JOIN peaks ON minutes = window_minutes AND peak >= min_accounts
GROUP BY window_minutes, min_accounts
