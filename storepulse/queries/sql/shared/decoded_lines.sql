-- The order lines among the first rows.
-- defines: line_rows
SELECT doc ->> 'id' AS id, doc ->> 'order_id' AS order_id, doc ->> 'sku_id' AS sku_id, doc ->> 'sku_name' AS sku_name,
    doc ->> 'order_price' AS order_price, doc ->> 'sku_num' AS sku_num, change_ts
FROM first_rows
WHERE table_name = 'order_detail'
