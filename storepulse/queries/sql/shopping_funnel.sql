-- uses: actions, stored_orders, stored_lines, order_lines
WITH journeys AS (
    SELECT uid, item_id, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, min(ts) AS began,
        min(ts) + 86400000 AS deadline
    FROM actions
    WHERE event_id = 'clickItem' AND uid IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
), with_carts AS (
    SELECT *, (
        SELECT min(ts) FROM actions a
        WHERE event_id = 'addCart' AND a.uid = j.uid AND a.item_id = j.item_id AND ts BETWEEN began AND deadline
    ) AS cart
    FROM journeys j
), with_orders AS (
    SELECT *, EXISTS (FROM order_lines
        WHERE user_id = uid AND sku_id = item_id AND created BETWEEN cart AND deadline) AS bought
    FROM with_carts
)
SELECT log_date, count(*) AS clicked, count(cart) AS carted, count(*) FILTER (bought) AS ordered,
    count(*) FILTER (bought) / count(*) AS conversion
FROM with_orders
GROUP BY log_date
