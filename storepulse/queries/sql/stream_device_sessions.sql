-- uses: actions
WITH paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, log_id) AS pause FROM actions WHERE mid IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY mid ORDER BY ts, log_id) AS visit FROM paused
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS event_count, count(DISTINCT uid) AS accounts,
    count(*) FILTER (event_id = 'coupon') AS coupons, count(*) FILTER (event_id = 'clickItem') AS item_clicks,
    first(page_id ORDER BY ts, log_id) AS entry_page_id, last(page_id ORDER BY ts, log_id) AS exit_page_id
FROM numbered
GROUP BY mid, visit
