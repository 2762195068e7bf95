-- uses: stored_orders, stored_lines, order_lines
SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, order_ts, line_ts FROM order_lines
WHERE in_time
