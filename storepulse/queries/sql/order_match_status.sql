-- uses: stored_orders, stored_lines
SELECT order_id, order_detail_id,
    CASE WHEN order_detail_id IS NULL THEN 'order_only' WHEN gap_ms IS NULL THEN 'line_only'
        WHEN gap_ms < -1800000 THEN 'line_early' WHEN gap_ms > 1800000 THEN 'line_late' ELSE 'matched' END AS status,
    gap_ms
FROM (
    SELECT coalesce(l.order_id, o.id) AS order_id, l.id AS order_detail_id,
        epoch_us(l.change_ts) // 1000 - epoch_us(o.change_ts) // 1000 AS gap_ms
    FROM line_rows l
    FULL JOIN order_rows o ON l.order_id = o.id
)
