-- uses: stored_orders, stored_lines
WITH partners AS (
    SELECT o.id AS order_id, l.id AS line_id
    FROM order_rows o
    JOIN line_rows l ON l.order_id = o.id AND abs(epoch_us(l.change_ts) - epoch_us(o.change_ts)) <= 1800000000
)
SELECT 'order' AS kind, id AS row_id, id AS order_id, change_ts + INTERVAL 30 MINUTES AS expired_at
FROM order_rows
WHERE id NOT IN (SELECT order_id FROM partners)
UNION ALL
SELECT 'line', id, order_id, change_ts + INTERVAL 30 MINUTES FROM line_rows
WHERE id NOT IN (SELECT line_id FROM partners)
