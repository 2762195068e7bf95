-- Lines with their order, if it has a valid creation time.
-- uses: typed_orders, typed_lines
SELECT l.id AS order_detail_id, o.id AS order_id, order_status, create_time, created, create_time[:10] AS dt, user_id,
    province_id, sku_id, sku_name, price, units, amount, o.change_ts AS order_ts, l.change_ts AS line_ts,
    abs(epoch_us(l.change_ts) - epoch_us(o.change_ts)) <= 1800000000 AS in_time
FROM typed_lines l
JOIN typed_orders o ON l.order_id = o.id
WHERE created IS NOT NULL
