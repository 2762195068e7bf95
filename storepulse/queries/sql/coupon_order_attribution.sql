-- uses: actions, stored_orders, stored_lines, order_lines
SELECT order_detail_id, user_id, sku_id, log_id AS coupon_log_id, mid, created - ts AS lag_ms,
    count(*) OVER (PARTITION BY order_detail_id) AS coupons, amount
FROM order_lines
JOIN actions ON event_id = 'coupon' AND uid = user_id AND item_id = sku_id AND ts BETWEEN created - 86400000 AND created
QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY ts DESC, log_id DESC) = 1
