-- uses: shop_changes
WITH entered AS (
    SELECT id, entry_id, row_no, image['order_status'] AS status, epoch_us(change_ts) // 1000 AS ms
    FROM shop_changes
    WHERE table_name = 'order_info' AND event_type <> 'DELETE' AND status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY entry_id, row_no)
), moves AS (
    SELECT lag(status) OVER history AS from_status, status AS to_status, ms - lag(ms) OVER history AS wait
    FROM entered
    WINDOW history AS (PARTITION BY id ORDER BY entry_id, row_no)
)
SELECT from_status, to_status, count(*) AS transitions, list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_ms,
    list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_ms, max(wait) AS max_ms
FROM moves
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
